WITH dated AS (
  SELECT url, html,
         CASE WHEN regexp_matches(url, '^https?://.*/(\d{4})/(\d{2})/(\d{2})/')
              THEN regexp_extract(url, '^https?://.*/(\d{4})/(\d{2})/(\d{2})/', 1) || '-' || regexp_extract(url, '^https?://.*/(\d{4})/(\d{2})/(\d{2})/', 2)
              WHEN regexp_matches(url, '^https?://.*/(\d{8})/')
              THEN substr(regexp_extract(url, '^https?://.*/(\d{8})/', 1), 1, 4) || '-' || substr(regexp_extract(url, '^https?://.*/(\d{8})/', 1), 5, 2)
         END AS period
  FROM crawl_pages),
raw AS (
  SELECT url, period,
         unnest(regexp_extract_all(regexp_replace(html, '\r|\n|&[^\n\r\x{85}\x{2028}\x{2029}]*?;', ' ', 'g'), '<p[^\n\r\x{85}\x{2028}\x{2029}]*?>([^\n\r\x{85}\x{2028}\x{2029}]*?)</p>', 1)) AS cap
  FROM dated WHERE period IS NOT NULL),
para AS (
  SELECT url, period,
         regexp_replace(regexp_replace(lower(cap), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS paragraph
  FROM raw),
tok AS (
  SELECT url, period, paragraph, list_filter(string_split_regex(paragraph, '[ ",()*]'), lambda t: t <> '') AS tokens
  FROM para),
kept AS (
  SELECT url, period, paragraph, CAST(len(tokens) AS INTEGER) AS n_tokens,
         list_filter(list_transform(tokens, lambda t: regexp_replace(t, '[^a-z]+', '', 'g')), lambda w: length(w) >= 5) AS words
  FROM tok WHERE len(tokens) >= 10),
counts AS (
  SELECT period, word, count(*) AS occurrences FROM (SELECT period, unnest(words) AS word FROM kept) GROUP BY 1, 2),
pwc AS (
  SELECT period, word, occurrences, sum(occurrences) OVER (PARTITION BY period) AS period_total FROM counts),
freq AS (SELECT period, word, occurrences, CAST(period_total AS BIGINT) AS period_total, occurrences / period_total::DOUBLE AS frequency FROM pwc),
lagged AS (
  SELECT word, period, frequency,
         CAST(substr(period, 1, 4) AS INTEGER) AS y, CAST(substr(period, 6, 2) AS INTEGER) AS m,
         lag(CAST(substr(period, 1, 4) AS INTEGER)) OVER w AS py, lag(CAST(substr(period, 6, 2) AS INTEGER)) OVER w AS pm,
         lag(frequency) OVER w AS pf
  FROM freq WINDOW w AS (PARTITION BY word ORDER BY period)),
v1 AS (
  SELECT word, period, frequency, pf,
         coalesce((y = py AND m = pm + 1) OR (y = py + 1 AND pm = 12 AND m = 1), false) AS has_prev FROM lagged),
v2 AS (
  SELECT word, period, frequency,
         CASE WHEN has_prev THEN frequency - pf ELSE frequency END AS abs_vel,
         CASE WHEN has_prev THEN (CASE WHEN frequency >= pf THEN sqrt(frequency / pf) ELSE -sqrt(pf / frequency) END) ELSE 1.0 END AS rel_vel
  FROM v1),
vel AS (SELECT word, period, frequency, abs_vel, rel_vel, 1e6 * abs(abs_vel) * rel_vel AS velocity FROM v2),
rk AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY velocity DESC, word ASC) AS rank FROM vel WHERE velocity > 0)
SELECT period, CAST(rank AS INTEGER) AS rank, word, velocity, frequency FROM rk WHERE rank <= 25
