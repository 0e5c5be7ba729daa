SELECT p.person_id, request_seq, f.flight_id, airport_location AS from_location,
       airplane_location AS to_location
FROM calls c
JOIN parked f ON lower(f.flight_id) = lower(c.flight_id)
JOIN tickets ON carrier = f.flight_id
JOIN persons p ON p.person_id = customer AND p.location_id = airport_location
JOIN route_path r ON r.route_id = f.route_id AND r.sequence > f.progress AND r.arrival = deplane_at
WHERE operation = 'passengers_board' AND airplane_location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.person_id ORDER BY request_seq) = 1
