WITH asked AS (
    FROM calls WHERE operation IN ('rename_flight', 'rename_airplane', 'rename_airport')
),
valid (request_seq, operation, scope, old_id, new_id, children_updated) AS (
    SELECT request_seq, operation, '', f.flight_id, new_id,
           (SELECT count(*) FROM tickets WHERE carrier = f.flight_id)
    FROM asked c JOIN flights f ON lower(f.flight_id) = lower(c.flight_id)
    WHERE operation = 'rename_flight' AND length(new_id) <= 50
      AND lower(new_id) NOT IN (SELECT lower(flight_id) FROM flights)
    UNION ALL
    SELECT request_seq, operation, a.airline_id, a.tail_num, new_id,
           (SELECT count(*) FROM flights
            WHERE support_airline = a.airline_id AND support_tail = a.tail_num)
    FROM asked c JOIN airplanes a
      ON lower(a.airline_id) = lower(c.airline_id) AND lower(a.tail_num) = lower(c.tail_num)
    WHERE operation = 'rename_airplane' AND length(new_id) <= 50
      AND NOT EXISTS (
          FROM airplanes b
          WHERE lower(b.airline_id) = lower(a.airline_id) AND lower(b.tail_num) = lower(new_id)
      )
      AND NOT EXISTS (FROM pilots WHERE flying_airline = a.airline_id AND flying_tail = a.tail_num)
    UNION ALL
    SELECT request_seq, operation, '', a.airport_id, new_id,
           (SELECT count(*) FROM tickets WHERE deplane_at = a.airport_id)
    FROM asked c JOIN airports a ON lower(a.airport_id) = lower(c.airport_id)
    WHERE operation = 'rename_airport' AND length(new_id) <= 3
      AND lower(new_id) NOT IN (SELECT lower(airport_id) FROM airports)
      AND a.airport_id NOT IN (SELECT unnest([departure, arrival]) FROM legs)
),
accepted AS (
    SELECT request_seq, 'applied' AS status, old_id, new_id, children_updated
    FROM valid
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY operation, scope, old_id)
        AND request_seq
          = min(request_seq) OVER (PARTITION BY operation, lower(scope), lower(new_id))
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq, operation FROM asked) LEFT JOIN accepted USING (request_seq)
