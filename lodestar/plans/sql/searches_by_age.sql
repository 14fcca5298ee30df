WITH s AS (SELECT user_id, query FROM searches WHERE user_id IS NOT NULL AND query IS NOT NULL),
j AS (SELECT CAST(u.age - (u.age % 10 + 10) % 10 AS VARCHAR) || ' - ' || CAST(u.age - (u.age % 10 + 10) % 10 + 9 AS VARCHAR) AS age_bucket,
             s.query FROM s JOIN search_users u ON s.user_id = u.user_id)
SELECT age_bucket, count(*) AS num_searches,
       sum(length(replace(query, ' ', ''))) / sum(len(string_split(query, ' ')))::DOUBLE AS avg_word_length
FROM j GROUP BY age_bucket
