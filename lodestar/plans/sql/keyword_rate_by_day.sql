WITH one AS (SELECT id_str, any_value(created_at) AS created_at, any_value(text) AS text FROM posts GROUP BY id_str),
d AS (
  SELECT strftime(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
         text,
         CAST(coalesce(list_has_any(string_split_regex(lower(text), '[ \t\n\x0B\f\r]+'),
              ['coffee', 'latte', 'espresso', 'cappuccino', 'macchiato', 'cortado', 'barista',
               'flat white', 'pour over', 'french press']), false) AS INTEGER) AS flag
  FROM one WHERE regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) '))
SELECT day, count(*) AS posts, count(text) AS with_text, CAST(sum(flag) AS BIGINT) AS keyword_posts,
       CASE WHEN count(text) > 0 THEN 100.0::DOUBLE * sum(flag) / count(text) END AS pct
FROM d WHERE day IS NOT NULL GROUP BY day
