WITH asked AS (FROM calls WHERE operation = 'start_route'),
accepted AS (
    SELECT request_seq, 'applied' AS status, route_id, l.leg_id, 1 AS sequence
    FROM asked c JOIN legs l ON lower(l.leg_id) = lower(c.leg_id)
    WHERE length(route_id) <= 50
      AND lower(route_id) NOT IN (SELECT lower(route_id) FROM route_paths)
      AND lower(route_id) NOT IN (SELECT lower(route_id) FROM flights)
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY lower(route_id))
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
