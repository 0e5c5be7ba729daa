WITH asked AS (FROM calls WHERE operation = 'offer_flight'),
routes AS (
    SELECT route_id, max(sequence) AS last_sequence FROM route_path GROUP BY route_id
    QUALIFY route_id = min(route_id) OVER (PARTITION BY lower(route_id))
),
accepted AS (
    SELECT request_seq, 'applied' AS status, flight_id, r.route_id, a.tail_num AS support_tail,
           if(a.tail_num IS NULL, NULL, c.progress) AS progress,
           CASE WHEN a.tail_num IS NOT NULL
                THEN try_cast(c.next_time[:-7] AS BIGINT) * 3600
                   + try_cast(c.next_time[-5:-4] AS INT) * 60 + try_cast(c.next_time[-2:] AS INT)
           END AS next_time
    FROM asked c
    JOIN routes r ON lower(r.route_id) = lower(c.route_id)
    LEFT JOIN airplanes a
      ON lower(a.airline_id) = lower(c.airline_id) AND lower(a.tail_num) = lower(c.tail_num)
    WHERE length(flight_id) <= 50
      AND lower(flight_id) NOT IN (SELECT lower(flight_id) FROM flights)
      AND (c.airline_id IS NULL AND c.tail_num IS NULL
           OR a.tail_num IS NOT NULL
          AND regexp_full_match(c.next_time, '[0-9]{1,3}(:[0-5][0-9]){2}')
          AND c.progress <= last_sequence
          AND c.progress >= CASE lower(airplane_status) WHEN 'on_ground' THEN 0
                                                        WHEN 'in_flight' THEN 1 END)
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY lower(flight_id))
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
