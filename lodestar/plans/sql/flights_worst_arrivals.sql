WITH avgs AS (
  SELECT origin_airport_id AS airport, avg(coalesce(arr_delay_new, 300)::DOUBLE) AS avg_arrival_delay
  FROM flights GROUP BY origin_airport_id)
SELECT CAST(row_number() OVER (ORDER BY avg_arrival_delay DESC, airport ASC NULLS FIRST) AS INTEGER) AS rank,
       airport, avg_arrival_delay
FROM avgs ORDER BY avg_arrival_delay DESC, airport ASC NULLS FIRST LIMIT 20
