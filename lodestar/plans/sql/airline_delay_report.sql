WITH d AS (
  SELECT unique_carrier, origin_airport_id, dest_airport_id,
         coalesce(dep_delay_new, 0)::DOUBLE AS dep, coalesce(arr_delay_new, 300)::DOUBLE AS arr
  FROM flights),
dep AS (SELECT origin_airport_id AS airport, avg(dep) AS avg_departure_delay FROM d GROUP BY 1),
arr AS (SELECT origin_airport_id AS airport, avg(arr) AS avg_arrival_delay FROM d GROUP BY 1)
SELECT d.unique_carrier, avg(d.arr - arr.avg_arrival_delay - dep.avg_departure_delay) AS normalized_arrival_delay
FROM d JOIN dep ON d.origin_airport_id = dep.airport
       JOIN arr ON d.dest_airport_id = arr.airport
GROUP BY d.unique_carrier
