WITH waiting AS (
    SELECT *, pilots_lacking <= 0 AS flown FROM parked WHERE next_stop IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY support_airline, support_tail ORDER BY lower(flight_id), flight_id
    ) = 1
),
boarding AS (
    SELECT person_id, flight_id, airplane_location
    FROM waiting f
    JOIN tickets ON carrier = flight_id
    JOIN persons ON person_id = customer AND location_id = airport_location
    JOIN route_path r ON r.route_id = f.route_id AND sequence > progress AND r.arrival = deplane_at
    WHERE airplane_location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY lower(flight_id), flight_id) = 1
),
seated AS (
    SELECT person_id, is_passenger, miles, coalesce(airplane_location, location_id) AS place
    FROM persons LEFT JOIN boarding USING (person_id)
),
leaving AS (
    SELECT person_id, flight_id
    FROM waiting
    JOIN tickets ON carrier = flight_id AND deplane_at = next_stop
    JOIN seated ON person_id = customer AND place = airplane_location
    JOIN airports ON airport_id = next_stop AND location_id IS NOT NULL
    WHERE flown
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY lower(flight_id), flight_id) = 1
)
SELECT flight_id, if(flown, 'flown', 'delayed') AS outcome, progress + flown::INT AS progress,
       next_time + if(flown, round(3600 * next_distance::BIGINT / speed)::BIGINT + 3600, 1800)
           AS next_time,
       (SELECT count(*) FROM boarding b WHERE b.flight_id = f.flight_id) AS boarded,
       (SELECT count(*) FROM leaving l WHERE l.flight_id = f.flight_id) AS disembarked,
       if(flown, next_distance, 0)
           * (SELECT count(miles) FROM seated WHERE is_passenger AND place = airplane_location)
           AS miles_credited
FROM waiting f
