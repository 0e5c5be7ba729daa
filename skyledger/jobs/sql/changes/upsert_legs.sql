WITH asked AS (
    SELECT *, request_seq = min(request_seq) OVER (PARTITION BY lower(leg_id)) AS first_use
    FROM calls WHERE operation = 'add_update_leg'
),
accepted AS (
    SELECT request_seq, leg_id, distance, d.airport_id AS departure, a.airport_id AS arrival
    FROM asked c
    JOIN airports d ON lower(d.airport_id) = lower(c.departure)
    JOIN airports a ON lower(a.airport_id) = lower(c.arrival)
    WHERE distance > 0
      AND (EXISTS (FROM legs l WHERE l.departure = d.airport_id AND l.arrival = a.airport_id)
           OR first_use AND length(leg_id) <= 50
          AND lower(leg_id) NOT IN (SELECT lower(leg_id) FROM legs))
),
merged AS (
    FROM legs
    UNION ALL
    SELECT arg_min(leg_id, request_seq), NULL, departure, arrival
    FROM accepted ANTI JOIN legs USING (departure, arrival)
    GROUP BY departure, arrival
)
SELECT m.leg_id, coalesce(arg_max(c.distance, request_seq), m.distance) AS distance,
       m.departure, m.arrival,
       CASE WHEN m.distance IS NULL THEN 'inserted'
            WHEN m.distance <> arg_max(c.distance, request_seq) THEN 'updated'
            ELSE 'unchanged' END AS effect
FROM merged m
LEFT JOIN accepted c ON list_sort([c.departure, c.arrival]) = list_sort([m.departure, m.arrival])
GROUP BY m.leg_id, m.distance, m.departure, m.arrival
