WITH asked AS (SELECT request_seq, flight_id FROM calls WHERE operation = 'retire_flight'),
accepted AS (
    SELECT min(request_seq) AS request_seq, 'applied' AS status, f.flight_id,
           (SELECT count(*) FROM tickets WHERE carrier = f.flight_id) AS tickets_deleted,
           (SELECT coalesce(sum(list_count(seats)), 0)::BIGINT FROM tickets
            WHERE carrier = f.flight_id) AS seats_deleted
    FROM asked c JOIN located f ON lower(f.flight_id) = lower(c.flight_id)
    WHERE grounded AND (progress = 0 OR ended)
    GROUP BY f.flight_id
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
