SELECT regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 1) AS addr,
       regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 2) AS logname,
       regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 3) AS "user",
       regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 4) AS time,
       regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 5) AS method,
       regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 6) AS uri,
       regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 7) AS proto,
       try_cast(regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 8) AS INTEGER) AS status,
       try_cast(regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 9) AS INTEGER) AS bytes
FROM access_log WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$')
