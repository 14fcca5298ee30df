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
  FROM payloads),
sg AS (
  SELECT id, user_id, unix_time,
         CASE WHEN unix_time - lag(unix_time) OVER (PARTITION BY user_id ORDER BY unix_time) <= 1800000 THEN 0 ELSE 1 END AS new_s
  FROM payloads_t WHERE user_id IS NOT NULL AND unix_time IS NOT NULL),
server_s AS (
  SELECT id, user_id, unix_time,
         CAST(sum(new_s) OVER (PARTITION BY user_id ORDER BY unix_time, new_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_index
  FROM sg),
ce AS (
  SELECT DISTINCT _p, _t, _n, referrer, url FROM client_events WHERE strpos(_p, '@') > 0 AND _n IS NOT NULL),
cg AS (
  SELECT *, _t * 1000 AS unix_time,
         CASE WHEN _t * 1000 - lag(_t * 1000) OVER (PARTITION BY _p ORDER BY _t) <= 1800000 THEN 0 ELSE 1 END AS new_s
  FROM ce),
client_s AS (
  SELECT _p, _t, _n, referrer, url, unix_time,
         CAST(sum(new_s) OVER (PARTITION BY _p ORDER BY _t, new_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_index
  FROM cg),
bounds AS (
  SELECT 'server' AS side, user_id AS "user", session_index, min(unix_time) AS start_ms, max(unix_time) AS end_ms, count(*) AS events
  FROM server_s GROUP BY 2, 3
  UNION ALL
  SELECT 'client' AS side, _p AS "user", session_index, min(unix_time), max(unix_time), count(*)
  FROM client_s GROUP BY 2, 3),
ids AS (SELECT DISTINCT id, email FROM id_translation),
pairs AS (
  SELECT c."user" AS user_email, c.session_index AS client_session, s."user" AS server_user_id, s.session_index AS server_session
  FROM bounds c JOIN ids ON ids.email = c."user" JOIN bounds s ON s."user" = ids.id
  WHERE c.side = 'client' AND s.side = 'server'
    AND ((c.start_ms < s.start_ms AND s.start_ms < c.end_ms) OR (s.start_ms < c.start_ms AND c.start_ms < s.end_ms))),
wse AS (
  SELECT strftime(make_timestamp(unix_time * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS iso_time, _p AS user_email,
         _n AS event, unix_time, session_index, url, referrer
  FROM client_s e WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.user_email = e._p AND p.client_session = e.session_index)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_email ORDER BY unix_time DESC, event ASC) AS k FROM wse)
SELECT iso_time, user_email, event, unix_time, user_email || '/' || CAST(session_index AS VARCHAR) AS session_id FROM r WHERE k = 1
