WITH one AS (SELECT id_str, any_value(text) AS text FROM posts GROUP BY id_str),
w AS (
  SELECT id_str,
         list_filter(list_transform(string_split_regex(lower(text), '[ \t\n\x0B\f\r]+'),
                     lambda t: regexp_extract(t, '^[^a-z'']*([a-z'']+)[^a-z'']*$', 1)),
                     lambda x: x <> '') AS words
  FROM one)
SELECT id_str, CAST(generate_subscripts(words, 1) AS INTEGER) AS position, unnest(words) AS word FROM w
