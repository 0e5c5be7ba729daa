WITH asked AS (SELECT request_seq, person_id FROM calls WHERE operation = 'remove_pilot_role'),
at_rest AS (SELECT flight_id FROM located WHERE grounded AND (progress = 0 OR ended)),
accepted AS (
    SELECT request_seq, 'applied' AS status, p.person_id,
           if(is_passenger, 'role_removed', 'person_deleted') AS effect,
           coalesce(list_count(licenses), 0) AS licenses_deleted,
           (SELECT count(*) FROM tickets WHERE customer = p.person_id AND NOT is_passenger)
               AS tickets_deleted
    FROM asked c
    JOIN persons p ON lower(p.person_id) = lower(c.person_id)
    JOIN pilots l ON l.person_id = p.person_id
    WHERE NOT EXISTS (
        FROM flights ANTI JOIN at_rest USING (flight_id)
        WHERE support_airline = flying_airline AND support_tail = flying_tail
    )
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY p.person_id)
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
