WITH asked AS (SELECT request_seq, person_id FROM calls WHERE operation = 'remove_passenger_role'),
riding AS (
    SELECT person_id, flight_id, airport_location
    FROM pilots JOIN persons USING (person_id) JOIN parked ON airplane_location = location_id
    WHERE (flying_airline = support_airline AND flying_tail = support_tail) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY lower(flight_id), flight_id) = 1
),
accepted AS (
    SELECT request_seq, 'applied' AS status, p.person_id,
           if(tax_id IS NULL, 'person_deleted', 'role_removed') AS effect,
           (SELECT count(*) FROM tickets WHERE customer = p.person_id AND tax_id IS NULL)
               AS tickets_deleted,
           if(tax_id IS NULL, NULL, coalesce(airport_location, p.location_id)) AS location_id
    FROM asked c
    JOIN persons p ON lower(p.person_id) = lower(c.person_id)
    LEFT JOIN pilots l ON l.person_id = p.person_id
    LEFT JOIN riding r ON r.person_id = p.person_id
    WHERE is_passenger AND (r.flight_id IS NULL OR airport_location IS NOT NULL)
      AND NOT EXISTS (FROM located WHERE airborne AND airplane_location = p.location_id)
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY p.person_id)
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
