WITH t AS (SELECT user_id, epoch(try_strptime('20' || timestamp, '%Y%m%d%H%M%S'))::BIGINT AS s
           FROM searches WHERE user_id IS NOT NULL AND regexp_matches(timestamp, '^\d{12}$')),
c AS (SELECT user_id, count(*) OVER (PARTITION BY user_id ORDER BY s RANGE BETWEEN CURRENT ROW AND 599 FOLLOWING) AS n
      FROM t WHERE s IS NOT NULL)
SELECT user_id, max(n) AS peak_searches FROM c GROUP BY user_id
