WITH raw AS (
  SELECT url,
         unnest(regexp_extract_all(regexp_replace(html, '\r|\n|&[^\n\r\x{85}\x{2028}\x{2029}]*?;', ' ', 'g'), '<p[^\n\r\x{85}\x{2028}\x{2029}]*?>([^\n\r\x{85}\x{2028}\x{2029}]*?)</p>', 1)) AS cap
  FROM crawl_pages),
para AS (
  SELECT url,
         regexp_replace(regexp_replace(lower(cap), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS paragraph
  FROM raw),
tok AS (
  SELECT url, paragraph, list_filter(string_split_regex(paragraph, '[ ",()*]'), lambda t: t <> '') AS tokens
  FROM para),
kept AS (
  SELECT url, paragraph, CAST(len(tokens) AS INTEGER) AS n_tokens,
         list_filter(list_transform(tokens, lambda t: regexp_replace(t, '[^a-z]+', '', 'g')), lambda w: length(w) >= 5) AS words
  FROM tok WHERE len(tokens) >= 10),
c AS (SELECT url, word, count(*) AS occurrences FROM (SELECT url, unnest(words) AS word FROM kept) GROUP BY 1, 2),
l AS (SELECT url, sum(occurrences) AS length FROM c GROUP BY 1),
p AS (SELECT word, count(*) AS pages FROM c GROUP BY 1),
s AS (SELECT url, word, occurrences, pages, occurrences / length * ln((SELECT count(*) FROM l) / pages) AS score
      FROM c JOIN l USING (url) JOIN p USING (word)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY url ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank FROM s)
SELECT url, rank, word, occurrences, pages, score FROM r WHERE rank <= 10
