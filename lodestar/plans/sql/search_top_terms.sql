WITH t AS (SELECT user_id, unnest(string_split_regex(lower(query), '[ \t\n\x0B\f\r]+')) AS term
           FROM searches WHERE query IS NOT NULL),
c AS (SELECT term, count(*) AS occurrences, count(DISTINCT user_id) AS users FROM t WHERE term <> '' GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term ASC) AS INTEGER) AS rank, term, occurrences, users
FROM c ORDER BY occurrences DESC, term ASC LIMIT 100
