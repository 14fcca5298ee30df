WITH n AS (SELECT DISTINCT place['full_name'] AS full_name FROM posts WHERE place['full_name'] IS NOT NULL)
SELECT full_name,
       CASE WHEN strpos(full_name, ',') > 0 AND length(full_name) - strpos(reverse(full_name), ',') + 1 > 1
            THEN regexp_replace(split_part(full_name, ',', -1), '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')
       END AS us_state
FROM n
