WITH r AS (SELECT regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 1) AS addr, regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 4) AS time, regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 6) AS uri, try_cast(regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 8) AS INTEGER) AS status, try_cast(regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 9) AS INTEGER) AS bytes FROM access_log WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$')), u AS (SELECT addr, uri, status, bytes, clock - to_seconds(off_s) AS utc FROM (SELECT time, CASE WHEN regexp_matches(time, '^\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$') THEN try_strptime(substr(time, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS clock, (CASE WHEN substr(time, 22, 1) = '-' THEN -1 ELSE 1 END) * (try_cast(substr(time, 23, 2) AS INTEGER) * 3600 + try_cast(substr(time, 25, 2) AS INTEGER) * 60) AS off_s, addr, uri, status, bytes FROM r) WHERE clock IS NOT NULL),
g AS (SELECT addr, uri, epoch(utc)::BIGINT AS s,
             CASE WHEN epoch(utc)::BIGINT - lag(epoch(utc)::BIGINT) OVER (PARTITION BY addr ORDER BY utc) <= 1800 THEN 0 ELSE 1 END AS new_s
      FROM u),
n AS (SELECT *, CAST(sum(new_s) OVER (PARTITION BY addr ORDER BY s, new_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_index FROM g)
SELECT addr, session_index, strftime(to_timestamp(min(s)) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS start_utc,
       strftime(to_timestamp(max(s)) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS end_utc, count(*) AS requests,
       CAST(sum(CASE WHEN strpos(uri, '.') > 0 AND split_part(uri, '.', -1) NOT IN ('jpg', 'JPG', 'gif', 'GIF', 'png', 'PNG', 'tiff', 'TIFF') THEN 1 ELSE 0 END) AS BIGINT) AS pages
FROM n GROUP BY addr, session_index
