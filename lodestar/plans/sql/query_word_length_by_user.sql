SELECT user_id, count(*) AS num_searches,
       sum(length(replace(query, ' ', ''))) / sum(len(string_split(query, ' ')))::DOUBLE AS avg_word_length
FROM searches WHERE user_id IS NOT NULL AND query IS NOT NULL GROUP BY user_id
