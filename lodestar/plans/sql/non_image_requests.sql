WITH r AS (SELECT regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 1) AS addr, regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 4) AS time, regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 6) AS uri, try_cast(regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 8) AS INTEGER) AS status, try_cast(regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 9) AS INTEGER) AS bytes FROM access_log WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$')),
u AS (SELECT DISTINCT uri FROM r)
SELECT uri,
       CASE WHEN strpos(uri, '.') > 0 THEN split_part(uri, '.', -1) END AS ext,
       coalesce(NOT (CASE WHEN strpos(uri, '.') > 0 THEN split_part(uri, '.', -1) END
                     IN ('jpg', 'JPG', 'gif', 'GIF', 'png', 'PNG', 'tiff', 'TIFF')), false) AS kept
FROM u
