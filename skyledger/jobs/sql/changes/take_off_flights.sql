WITH asked AS (SELECT request_seq, flight_id FROM calls WHERE operation = 'flight_takeoff'),
accepted AS (
    SELECT request_seq, if(pilots_lacking > 0, 'delayed', 'applied') AS status, f.flight_id,
           progress + if(pilots_lacking > 0, 0, 1) AS progress,
           next_time + if(pilots_lacking > 0, 1800,
                          round(3600 * next_distance::BIGINT / speed)::BIGINT) AS next_time
    FROM asked c JOIN located f ON lower(f.flight_id) = lower(c.flight_id)
    WHERE grounded AND (pilots_lacking > 0 OR next_stop IS NOT NULL)
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY f.flight_id)
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
