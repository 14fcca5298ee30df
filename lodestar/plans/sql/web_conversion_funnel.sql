WITH e AS (SELECT _p, _t, _n FROM client_events WHERE strpos(_p, '@') > 0),
a AS (SELECT _p, min(_t) AS t1 FROM e WHERE _n = 'viewed page' GROUP BY _p),
b AS (SELECT a._p, t1, min(_t) AS t2 FROM a LEFT JOIN e
      ON e._p = a._p AND _n = 'signed in' AND _t > t1 AND _t <= t1 + 604800 GROUP BY 1, 2),
c AS (SELECT b._p, t1, t2, min(_t) AS t3 FROM b LEFT JOIN e
      ON e._p = b._p AND _n = 'started trial' AND _t > t2 AND _t <= t1 + 604800 GROUP BY 1, 2, 3),
d AS (SELECT c._p, t1, t2, t3, min(_t) AS t4 FROM c LEFT JOIN e
      ON e._p = c._p AND _n = 'upgraded plan' AND _t > t3 AND _t <= t1 + 604800 GROUP BY 1, 2, 3, 4),
n AS (SELECT strftime(make_timestamp(t1 * 1000000), '%Y-%m-%d') AS entry_date,
             [count(t1), count(t2), count(t3), count(t4)] AS people FROM d GROUP BY 1)
SELECT entry_date, step, ['viewed page', 'signed in', 'started trial', 'upgraded plan'][step] AS event,
       people[step] AS people, people[step] / people[1] AS rate
FROM n, (SELECT unnest([1, 2, 3, 4]) AS step)
