WITH paired AS (
    SELECT *, (lower(departure), departure) < (lower(arrival), arrival) AS rising FROM legs
)
SELECT if(rising, departure, arrival) AS airport_a, if(rising, arrival, departure) AS airport_b,
       count(DISTINCT leg_id) AS num_legs, min(distance) AS min_distance,
       max(distance) AS max_distance, count(DISTINCT route_id) AS num_routes,
       count(DISTINCT flight_id) AS num_flights
FROM paired LEFT JOIN route_paths USING (leg_id) LEFT JOIN flights USING (route_id)
GROUP BY airport_a, airport_b
HAVING count(DISTINCT distance) > 1
