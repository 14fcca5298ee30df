WITH avgs AS (
  SELECT origin_airport_id AS airport, avg(coalesce(dep_delay_new, 0)::DOUBLE) AS avg_departure_delay
  FROM flights GROUP BY origin_airport_id)
SELECT CAST(row_number() OVER (ORDER BY avg_departure_delay DESC, airport ASC NULLS FIRST) AS INTEGER) AS rank,
       airport, avg_departure_delay
FROM avgs ORDER BY avg_departure_delay DESC, airport ASC NULLS FIRST LIMIT 20
