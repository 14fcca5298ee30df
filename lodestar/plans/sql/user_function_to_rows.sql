WITH y AS (SELECT lower(word) AS word, year, sum(occurrences::BIGINT) AS n FROM ngrams
           WHERE regexp_full_match(word, '[A-Za-z]+') GROUP BY 1, 2),
g AS (SELECT *, year - row_number() OVER (PARTITION BY word ORDER BY year) AS run FROM y)
SELECT word, min(year) AS first_year, max(year) AS last_year, CAST(sum(n) AS BIGINT) AS occurrences FROM g GROUP BY word, run
