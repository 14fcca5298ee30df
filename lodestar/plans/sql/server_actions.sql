WITH log AS (
  SELECT string_split(line, chr(9)) AS parts FROM server_log),
split AS (
  SELECT parts[1] AS id, parts[2] AS generated_at, parts[3] AS received_at, parts[4] AS source_id,
         parts[5] AS source_name, parts[6] AS source_ip, parts[7] AS facility, parts[8] AS severity,
         parts[9] AS program, CASE WHEN len(parts) >= 10 THEN array_to_string(parts[10:], chr(9)) END AS message
  FROM log),
pay AS (
  SELECT id, substr(replace(message, chr(9), ': '), 12) AS payload FROM split WHERE strpos(message, 'app_request') > 0),
obj AS (
  SELECT id, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j FROM pay),
payloads AS (
  SELECT id, json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.timestamp') AS timestamp,
         json_extract_string(j, '$.controller') AS controller, json_extract_string(j, '$.action') AS action
  FROM obj),
payloads_t AS (
  SELECT *, CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
                 THEN epoch_ms(try_cast(timestamp AS TIMESTAMPTZ)) END AS unix_time
  FROM payloads)
SELECT controller, action, count(*) AS requests, count(DISTINCT user_id) AS users,
       CAST(sum(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS anonymous
FROM payloads_t WHERE controller IS NOT NULL GROUP BY 1, 2
