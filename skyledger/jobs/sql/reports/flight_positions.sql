SELECT f.flight_id, a.location_id AS airplane_location,
       (SELECT max(sequence) FROM route_path p WHERE p.route_id = f.route_id) AS last_sequence,
       CASE WHEN airborne THEN 'airborne' WHEN ended THEN 'ended' WHEN grounded THEN 'waiting'
            ELSE 'unlocated' END AS phase,
       departure, arrival, distance AS leg_distance, next_distance AS next_leg_distance,
       current_airport, airports.location_id AS airport_location
FROM flights f
JOIN airplanes a ON a.airline_id = f.support_airline AND a.tail_num = f.support_tail
LEFT JOIN located USING (flight_id)
LEFT JOIN airports ON airport_id = current_airport
