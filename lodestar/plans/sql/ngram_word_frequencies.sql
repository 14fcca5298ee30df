WITH d AS (SELECT lower(word) AS word, sum(occurrences::BIGINT) AS occurrences FROM ngrams
           WHERE year BETWEEN 2004 AND 9999 AND regexp_full_match(word, '[A-Za-z]+') GROUP BY 1)
SELECT word, CAST(occurrences AS BIGINT) AS occurrences, occurrences / (SELECT sum(occurrences) FROM d)::DOUBLE AS frequency FROM d
