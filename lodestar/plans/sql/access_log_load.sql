WITH parsed AS (
  SELECT line, regexp_matches(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$') AS fits,
         regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^ "]+) (\S+) ([^ "]+)" (\d{3}) (\d+|-)[ \t]*$', 4) AS time
  FROM access_log),
sorted AS (
  SELECT line, CASE WHEN NOT fits THEN 'format'
                    WHEN NOT regexp_matches(time, '^\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$')
                         OR try_strptime(substr(time, 1, 20), '%d/%b/%Y:%H:%M:%S') IS NULL THEN 'time' END AS reason
  FROM parsed)
SELECT line, reason, count(*) AS occurrences FROM sorted WHERE reason IS NOT NULL GROUP BY line, reason
