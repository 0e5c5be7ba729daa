SELECT p.person_id, request_seq, f.flight_id, current_airport AS airport_id,
       airport_location AS to_location
FROM calls c
JOIN parked f ON lower(f.flight_id) = lower(c.flight_id)
JOIN tickets ON carrier = f.flight_id AND deplane_at = current_airport
JOIN persons p ON p.person_id = customer AND p.location_id = airplane_location
WHERE operation = 'passengers_disembark' AND airport_location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.person_id ORDER BY request_seq) = 1
