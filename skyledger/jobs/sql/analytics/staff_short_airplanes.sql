WITH departing AS (
    FROM located WHERE grounded AND next_stop IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY support_airline, support_tail ORDER BY lower(flight_id), flight_id
    ) = 1
),
vacancies AS (
    SELECT *, row_number() OVER (
               PARTITION BY airport_id, kind
               ORDER BY next_time NULLS LAST, lower(flight_id), flight_id, vacancy
           ) AS place
    FROM (
        SELECT flight_id, current_airport AS airport_id, lower(plane_type) AS kind, next_time,
               unnest(range(1, pilots_lacking + 1))::INT AS vacancy
        FROM departing
    )
),
candidates AS (
    SELECT person_id, experience, airport_id, [lower(held) FOR held IN licenses] AS kinds
    FROM pilots JOIN persons USING (person_id) JOIN airports USING (location_id)
    WHERE flying_airline IS NULL OR flying_tail IS NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY lower(airport_id), airport_id) = 1
),
jets AS (
    SELECT flight_id, vacancy, airport_id, person_id
    FROM vacancies LEFT JOIN (
        SELECT *, row_number() OVER (
                   PARTITION BY airport_id
                   ORDER BY experience DESC NULLS LAST, lower(person_id), person_id
               ) AS place
        FROM candidates WHERE list_contains(kinds, 'jet')
    ) USING (airport_id, place)
    WHERE kind = 'jet'
)
FROM jets
UNION ALL
SELECT flight_id, vacancy, airport_id, person_id
FROM vacancies LEFT JOIN (
    SELECT *, row_number() OVER (
               PARTITION BY airport_id
               ORDER BY experience DESC NULLS LAST, lower(person_id), person_id
           ) AS place
    FROM candidates ANTI JOIN jets USING (person_id)
    WHERE list_contains(kinds, 'prop')
) USING (airport_id, place)
WHERE kind = 'prop'
