WITH asked AS (
    SELECT *, tax_id IS NOT NULL AND experience IS NOT NULL AS is_pilot
    FROM calls WHERE operation = 'add_person'
),
accepted AS (
    SELECT request_seq, 'applied' AS status, person_id, is_pilot,
           miles IS NOT NULL AS is_passenger, if(is_pilot, a.tail_num, NULL) AS flying_tail
    FROM asked c LEFT JOIN airplanes a
      ON lower(a.airline_id) = lower(c.airline_id) AND lower(a.tail_num) = lower(c.tail_num)
    WHERE length(person_id) <= 50 AND length(first_name) <= 100
      AND coalesce(length(last_name), 0) <= 100
      AND lower(person_id) NOT IN (SELECT lower(person_id) FROM persons)
      AND lower(c.location_id) IN (FROM owned_locations)
      AND (NOT is_pilot
           OR length(tax_id) <= 50
          AND lower(tax_id) NOT IN (SELECT lower(tax_id) FROM pilots)
          AND lower(person_id) NOT IN (SELECT lower(person_id) FROM pilots)
          AND (c.airline_id IS NULL OR c.tail_num IS NULL OR a.tail_num IS NOT NULL))
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY lower(person_id))
        AND (NOT is_pilot
             OR request_seq = min(request_seq) OVER (PARTITION BY is_pilot, lower(tax_id)))
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
