SELECT unique_carrier, year, month, count(*) AS flights,
       CAST(sum(CASE WHEN cancelled = 1 THEN 1 ELSE 0 END) AS BIGINT) AS cancelled,
       sum(CASE WHEN cancelled = 1 THEN 1 ELSE 0 END) / count(*) AS cancel_rate,
       avg(dep_delay::DOUBLE) AS avg_dep_delay, avg(arr_delay::DOUBLE) AS avg_arr_delay
FROM flights GROUP BY unique_carrier, year, month
