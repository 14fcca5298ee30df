WITH d AS (SELECT lower(word) AS word, sum(occurrences::BIGINT) AS occurrences FROM ngrams
           WHERE year BETWEEN 2004 AND 9999 AND regexp_full_match(word, '[A-Za-z]+') GROUP BY 1)
SELECT count(*) AS num_unique_words, CAST(sum(occurrences) AS BIGINT) AS total_num_words FROM d HAVING count(*) > 0
