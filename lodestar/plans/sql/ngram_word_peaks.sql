WITH y AS (SELECT lower(word) AS word, year, CAST(sum(occurrences::BIGINT) AS BIGINT) AS n FROM ngrams
           WHERE regexp_full_match(word, '[A-Za-z]+') GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, year ASC) AS k FROM y)
SELECT word, CAST(sum(n) AS BIGINT) AS total, CAST(max(CASE WHEN k = 1 THEN year END) AS INTEGER) AS peak_year,
       CAST(max(CASE WHEN k = 1 THEN n END) AS BIGINT) AS peak_occurrences, min(year) AS first_year, max(year) AS last_year
FROM r GROUP BY word
