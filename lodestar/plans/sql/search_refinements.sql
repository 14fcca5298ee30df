WITH t AS (SELECT user_id, trim(regexp_replace(lower(query), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS query,
                  epoch(try_strptime('20' || timestamp, '%Y%m%d%H%M%S'))::BIGINT AS s
           FROM searches WHERE user_id IS NOT NULL AND regexp_matches(timestamp, '^\d{12}$')),
g AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY user_id ORDER BY s) <= 1800 THEN 0 ELSE 1 END AS opens
      FROM t WHERE s IS NOT NULL),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY s, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM g),
steps AS (SELECT user_id, query, lead(query) OVER (PARTITION BY user_id, session ORDER BY s, query) AS next_query
          FROM n WHERE query <> ''),
c AS (SELECT query, next_query, count(*) AS times, count(DISTINCT user_id) AS users
      FROM steps WHERE query <> next_query GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query ORDER BY users DESC, times DESC, next_query) AS INTEGER) AS rank FROM c)
SELECT query, rank, next_query, times, users FROM r WHERE rank <= 10
