WITH r AS (SELECT regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 1) AS addr, regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 4) AS time, regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 6) AS uri, try_cast(regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 8) AS INTEGER) AS status, try_cast(regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 9) AS INTEGER) AS bytes FROM access_log WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$')),
c AS (SELECT substr(strftime(clock + to_seconds(off_s), '%Y-%m-%dT%H:%M:%S'), 1, 10) AS date, uri, count(*) AS n, sum(bytes) AS b FROM (SELECT time, CASE WHEN regexp_matches(time, '^\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$') THEN try_strptime(substr(time, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS clock, (CASE WHEN substr(time, 22, 1) = '-' THEN -1 ELSE 1 END) * (try_cast(substr(time, 23, 2) AS INTEGER) * 3600 + try_cast(substr(time, 25, 2) AS INTEGER) * 60) AS off_s, uri, bytes FROM r) WHERE strpos(uri, '.') > 0 AND split_part(uri, '.', -1) NOT IN ('jpg', 'JPG', 'gif', 'GIF', 'png', 'PNG', 'tiff', 'TIFF') GROUP BY 1, 2),
tot AS (SELECT date, CAST(sum(n) AS BIGINT) AS num_requests, CAST(sum(b) AS BIGINT) AS num_bytes FROM c GROUP BY date),
rk AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, uri ASC) AS rnk FROM c),
top AS (SELECT date, list({'uri': uri, 'num_requests': n, 'num_bytes': CAST(b AS BIGINT)} ORDER BY rnk) AS top_uris
        FROM rk WHERE rnk <= 10 GROUP BY date)
SELECT tot.date, num_requests, num_bytes, top_uris FROM tot LEFT JOIN top ON tot.date IS NOT DISTINCT FROM top.date
