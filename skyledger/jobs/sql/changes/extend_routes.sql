WITH asked AS (FROM calls WHERE operation = 'extend_route'),
routes AS (
    SELECT route_id, arg_max(arrival, sequence) AS final_stop FROM route_path GROUP BY route_id
    QUALIFY route_id = min(route_id) OVER (PARTITION BY lower(route_id))
),
steps AS (
    SELECT request_seq, r.route_id, l.leg_id, row_number() OVER in_order AS step,
           l.departure = coalesce(lag(l.arrival) OVER in_order, final_stop) AS joins_up
    FROM asked c
    JOIN routes r ON lower(r.route_id) = lower(c.route_id)
    JOIN legs l ON lower(l.leg_id) = lower(c.leg_id)
    WINDOW in_order AS (PARTITION BY r.route_id ORDER BY request_seq)
),
accepted AS (
    SELECT request_seq, 'applied' AS status, route_id, leg_id,
           (step + (SELECT max(sequence) FROM route_paths p WHERE p.route_id = s.route_id))::INT
               AS sequence
    FROM steps s
    QUALIFY bool_and(joins_up) OVER (PARTITION BY route_id ORDER BY request_seq)
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
