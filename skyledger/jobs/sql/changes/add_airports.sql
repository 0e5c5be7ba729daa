WITH asked AS (FROM calls WHERE operation = 'add_airport'),
accepted AS (
    SELECT request_seq, 'applied' AS status, airport_id, city, state, location_id
    FROM asked
    WHERE length(airport_id) <= 3 AND length(city) <= 100 AND length(state) <= 2
      AND coalesce(length(airport_name), 0) <= 200 AND coalesce(length(location_id), 0) <= 50
      AND lower(airport_id) NOT IN (SELECT lower(airport_id) FROM airports)
      AND (location_id IS NULL OR lower(location_id) NOT IN (FROM owned_locations))
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY lower(airport_id))
        AND (location_id IS NULL
             OR request_seq = min(request_seq) OVER (PARTITION BY lower(location_id)))
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
