WITH geo AS (
  SELECT place['full_name'] AS full_name, text FROM posts
  WHERE place['country_code'] = 'US' AND place['place_type'] = 'city'),
s AS (
  SELECT CASE WHEN strpos(full_name, ',') > 0 AND length(full_name) - strpos(reverse(full_name), ',') + 1 > 1
              THEN regexp_replace(split_part(full_name, ',', -1), '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')
         END AS us_state,
         CAST(coalesce(list_has_any(string_split_regex(lower(text), '[ \t\n\x0B\f\r]+'),
              ['coffee', 'latte', 'espresso', 'cappuccino', 'macchiato', 'cortado', 'barista',
               'flat white', 'pour over', 'french press']), false) AS INTEGER) AS flag,
         text
  FROM geo)
SELECT us_state, CAST(sum(flag) AS BIGINT) AS num_coffee_tweets, count(text) AS num_tweets,
       CASE WHEN count(text) > 0 THEN 100.0::DOUBLE * sum(flag) / count(text) END AS pct_coffee_tweets
FROM s WHERE us_state IS NOT NULL GROUP BY us_state
