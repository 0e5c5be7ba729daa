WITH queued AS (
    SELECT airport_id, person_id,
           row_number() OVER (PARTITION BY airport_id ORDER BY lower(person_id), person_id) AS place
    FROM airports JOIN persons USING (location_id)
)
SELECT airport_id, ceil(place / 1000)::BIGINT AS page, count(*) AS num_persons,
       string_agg(person_id, ',' ORDER BY place) AS person_list
FROM queued
GROUP BY ALL
