WITH asked AS (FROM calls WHERE operation = 'add_airplane'),
accepted AS (
    SELECT request_seq, 'applied' AS status, l.airline_id, tail_num, location_id
    FROM asked c JOIN airlines l ON lower(l.airline_id) = lower(c.airline_id)
    WHERE length(tail_num) <= 50 AND seat_capacity > 0 AND speed > 0
      AND coalesce(length(location_id), 0) <= 50 AND coalesce(length(plane_type), 0) <= 100
      AND coalesce(CASE lower(plane_type) WHEN 'jet' THEN jet_engines WHEN 'prop' THEN propellers
                   END, 1) > 0
      AND (location_id IS NULL OR lower(location_id) NOT IN (FROM owned_locations))
      AND NOT EXISTS (
          FROM airplanes a
          WHERE lower(a.airline_id) = lower(c.airline_id) AND lower(a.tail_num) = lower(c.tail_num)
      )
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY l.airline_id, lower(tail_num))
        AND (location_id IS NULL
             OR request_seq = min(request_seq) OVER (PARTITION BY lower(location_id)))
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
