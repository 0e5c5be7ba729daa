WITH asked AS (FROM calls WHERE operation = 'purchase_ticket_and_seat'),
accepted AS (
    SELECT request_seq, 'applied' AS status, ticket_id, cost, f.flight_id AS carrier,
           p.person_id AS customer, a.airport_id AS deplane_at, seat_number
    FROM asked c
    JOIN flights f ON lower(f.flight_id) = lower(c.flight_id)
    JOIN persons p ON lower(p.person_id) = lower(c.person_id)
    JOIN airports a ON lower(a.airport_id) = lower(c.airport_id)
    WHERE length(ticket_id) <= 50 AND length(seat_number) <= 50
      AND lower(ticket_id) NOT IN (SELECT lower(ticket_id) FROM tickets)
      AND NOT EXISTS (FROM held_seats h WHERE h.carrier = f.flight_id AND seat = lower(seat_number))
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY lower(ticket_id))
        AND request_seq = min(request_seq) OVER (PARTITION BY f.flight_id, lower(seat_number))
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
