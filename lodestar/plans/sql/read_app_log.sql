WITH log AS (
  SELECT string_split(line, chr(9)) AS parts FROM server_log),
split AS (
  SELECT parts[1] AS id, parts[2] AS generated_at, parts[3] AS received_at, parts[4] AS source_id,
         parts[5] AS source_name, parts[6] AS source_ip, parts[7] AS facility, parts[8] AS severity,
         parts[9] AS program, CASE WHEN len(parts) >= 10 THEN array_to_string(parts[10:], chr(9)) END AS message
  FROM log)
SELECT * FROM split
