WITH t AS (SELECT user_id, query, epoch(try_strptime('20' || timestamp, '%Y%m%d%H%M%S'))::BIGINT AS s
           FROM searches WHERE user_id IS NOT NULL AND regexp_matches(timestamp, '^\d{12}$')),
g AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY user_id ORDER BY s) <= 1800 THEN 0 ELSE 1 END AS new_s
      FROM t WHERE s IS NOT NULL),
n AS (SELECT *, CAST(sum(new_s) OVER (PARTITION BY user_id ORDER BY s, new_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_index FROM g)
SELECT user_id, session_index,
       strftime(to_timestamp(min(s)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS start,
       strftime(to_timestamp(max(s)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS "end",
       count(*) AS searches, count(DISTINCT query) AS distinct_queries
FROM n GROUP BY user_id, session_index
