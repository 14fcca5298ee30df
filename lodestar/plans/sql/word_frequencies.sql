WITH w AS (
  SELECT unnest(list_filter(list_transform(string_split_regex(lower(text), '[ \t\n\x0B\f\r]+'),
                lambda t: regexp_extract(t, '^[^a-z'']*([a-z'']+)[^a-z'']*$', 1)),
                lambda x: x <> '')) AS word
  FROM posts),
c AS (SELECT word, count(*) AS occurrences FROM w WHERE length(word) >= 5 GROUP BY word)
SELECT word, occurrences, occurrences / (SELECT sum(occurrences) FROM c)::DOUBLE AS frequency FROM c
