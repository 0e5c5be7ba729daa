SELECT f.flight_id, lower(c.seat_number) AS seat_number, min(c.request_seq) AS request_seq,
       first(c.ticket_id ORDER BY c.request_seq) AS ticket_id,
       first(c.person_id ORDER BY c.request_seq) AS person_id, count(*) AS num_claims
FROM calls c JOIN flights f ON lower(f.flight_id) = lower(c.flight_id)
WHERE operation = 'purchase_ticket_and_seat' AND c.seat_number IS NOT NULL
  AND NOT EXISTS (FROM held_seats WHERE carrier = f.flight_id AND seat = lower(c.seat_number))
GROUP BY f.flight_id, lower(c.seat_number)
