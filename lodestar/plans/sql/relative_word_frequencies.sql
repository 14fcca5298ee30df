WITH p AS (
  SELECT list_filter(list_transform(string_split_regex(lower(text), '[ \t\n\x0B\f\r]+'),
                lambda t: regexp_extract(t, '^[^a-z'']*([a-z'']+)[^a-z'']*$', 1)),
                lambda x: x <> '') AS words,
         coalesce(list_has_any(string_split_regex(lower(text), '[ \t\n\x0B\f\r]+'),
              ['coffee', 'latte', 'espresso', 'cappuccino', 'macchiato', 'cortado', 'barista',
               'flat white', 'pour over', 'french press']), false) AS hit
  FROM posts),
w AS (SELECT unnest(words) AS word, hit FROM p),
c AS (SELECT word, count(*) AS n, sum(CASE WHEN hit THEN 1 ELSE 0 END) AS s
      FROM w WHERE length(word) >= 5 GROUP BY word),
t AS (SELECT sum(n)::DOUBLE AS tn, sum(s)::DOUBLE AS ts FROM c)
SELECT word, CAST(s AS BIGINT) AS subset_occurrences, n AS corpus_occurrences,
       s / ts AS subset_frequency, n / tn AS corpus_frequency, (s / ts) / (n / tn) AS rel_frequency
FROM c, t WHERE s > 0 AND n / tn > 1.25e-6
