WITH stops AS (
    SELECT route_id, sequence, arrival, city, state
    FROM route_path JOIN airports ON airport_id = arrival
)
SELECT ticket_id, deplane_at, arg_min(s.arrival, s.sequence) AS alternative_airport,
       min(s.sequence) AS sequence
FROM tickets
JOIN flights f ON flight_id = carrier
JOIN airports goal ON goal.airport_id = deplane_at
LEFT JOIN stops s
  ON s.route_id = f.route_id AND lower(s.city) = lower(goal.city)
 AND lower(s.state) = lower(goal.state)
WHERE NOT EXISTS (FROM route_path p WHERE p.route_id = f.route_id AND p.arrival = deplane_at)
GROUP BY ticket_id, deplane_at
