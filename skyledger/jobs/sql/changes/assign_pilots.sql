WITH asked AS (
    SELECT request_seq, flight_id, person_id FROM calls WHERE operation = 'assign_pilot'
),
accepted AS (
    SELECT request_seq, 'applied' AS status, p.person_id, support_airline AS flying_airline,
           support_tail AS flying_tail, airplane_location AS location_id
    FROM asked c
    JOIN parked f ON lower(f.flight_id) = lower(c.flight_id)
    JOIN persons p ON lower(p.person_id) = lower(c.person_id)
    JOIN pilots l ON l.person_id = p.person_id
    WHERE airplane_location IS NOT NULL AND p.location_id = airport_location
      AND (l.flying_airline IS NULL OR l.flying_tail IS NULL)
      AND list_contains([lower(held) FOR held IN licenses], lower(plane_type))
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY p.person_id)
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
