WITH occupied AS (
    SELECT flight_id
    FROM parked
    JOIN persons ON location_id = airplane_location AND is_passenger
    LEFT JOIN pilots USING (person_id)
    WHERE (flying_airline = support_airline AND flying_tail = support_tail) IS NOT TRUE
)
SELECT l.person_id, request_seq, f.flight_id, current_airport AS airport_id,
       airport_location AS to_location
FROM calls c
JOIN parked f ON lower(f.flight_id) = lower(c.flight_id)
JOIN pilots l ON flying_airline = support_airline AND flying_tail = support_tail
WHERE operation = 'recycle_crew' AND ended AND f.flight_id NOT IN (FROM occupied)
  AND airplane_location IS NOT NULL AND airport_location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.person_id ORDER BY request_seq) = 1
