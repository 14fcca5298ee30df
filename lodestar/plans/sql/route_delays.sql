SELECT origin_airport_id AS origin, dest_airport_id AS dest, count(*) AS flights,
       CAST(sum(CASE WHEN cancelled = 0 AND arr_delay_new IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS completed,
       avg(CASE WHEN cancelled = 0 AND arr_delay_new IS NOT NULL THEN arr_delay_new::DOUBLE END) AS avg_arr_delay_new
FROM flights WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
GROUP BY 1, 2
