SELECT current_airport AS airport_id,
       row_number() OVER (
           PARTITION BY current_airport ORDER BY next_time, lower(flight_id), flight_id
       )::INT AS place,
       flight_id, shown AS departs, next_stop,
       (SELECT arg_max(p.arrival, sequence) FROM route_path p WHERE p.route_id = f.route_id)
           AS final_stop
FROM located f JOIN clock ON seconds = next_time
WHERE grounded AND next_stop IS NOT NULL
QUALIFY place <= 10
