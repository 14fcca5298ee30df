WITH ce AS (
  SELECT DISTINCT _p, _t, _n, referrer, url FROM client_events WHERE strpos(_p, '@') > 0 AND _n IS NOT NULL),
cg AS (
  SELECT *, _t * 1000 AS unix_time,
         CASE WHEN _t * 1000 - lag(_t * 1000) OVER (PARTITION BY _p ORDER BY _t) <= 1800000 THEN 0 ELSE 1 END AS new_s
  FROM ce),
client_s AS (
  SELECT _p, _t, _n, referrer, url, unix_time,
         CAST(sum(new_s) OVER (PARTITION BY _p ORDER BY _t, new_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_index
  FROM cg)
SELECT strftime(make_timestamp(_t * 1000000), '%Y-%m-%d') AS date, _n AS event, count(*) AS events, count(DISTINCT _p) AS people
FROM client_s GROUP BY 1, 2
