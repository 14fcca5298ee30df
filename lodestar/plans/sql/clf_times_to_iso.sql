WITH r AS (SELECT regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 1) AS addr, regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 4) AS time, regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 6) AS uri, try_cast(regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 8) AS INTEGER) AS status, try_cast(regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 9) AS INTEGER) AS bytes FROM access_log WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$')),
t AS (SELECT time, CASE WHEN regexp_matches(time, '^\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$') THEN try_strptime(substr(time, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS clock, (CASE WHEN substr(time, 22, 1) = '-' THEN -1 ELSE 1 END) * (try_cast(substr(time, 23, 2) AS INTEGER) * 3600 + try_cast(substr(time, 25, 2) AS INTEGER) * 60) AS off_s FROM (SELECT DISTINCT time FROM r))
SELECT time,
       strftime(clock + to_seconds(off_s), '%Y-%m-%dT%H:%M:%S') AS iso_time,
       strftime(clock - to_seconds(off_s), '%Y-%m-%dT%H:%M:%S') AS utc_time,
       substr(strftime(clock + to_seconds(off_s), '%Y-%m-%dT%H:%M:%S'), 1, 10) AS date
FROM t
