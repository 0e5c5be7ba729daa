WITH asked AS (FROM calls WHERE operation = 'delete_airplane'),
doomed AS (
    SELECT min(request_seq) AS request_seq, a.airline_id, a.tail_num
    FROM asked c JOIN airplanes a
      ON lower(a.airline_id) = lower(c.airline_id) AND lower(a.tail_num) = lower(c.tail_num)
    WHERE NOT EXISTS (FROM pilots WHERE flying_airline = a.airline_id AND flying_tail = a.tail_num)
    GROUP BY a.airline_id, a.tail_num
),
accepted AS (
    SELECT request_seq, 'applied' AS status, count(DISTINCT flight_id) AS flights_deleted,
           count(ticket_id) AS tickets_deleted,
           coalesce(sum(list_count(seats)), 0)::BIGINT AS seats_deleted
    FROM doomed
    LEFT JOIN flights ON support_airline = airline_id AND support_tail = tail_num
    LEFT JOIN tickets ON carrier = flight_id
    GROUP BY request_seq
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
