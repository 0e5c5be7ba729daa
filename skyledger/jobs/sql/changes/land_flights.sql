WITH landing AS (
    FROM located
    WHERE airborne
      AND lower(flight_id) IN (
          SELECT lower(flight_id) FROM calls WHERE operation = 'flight_landing'
      )
)
SELECT 'flight' AS entity, flight_id AS id, 3600::BIGINT AS gain, next_time + 3600 AS new_value
FROM landing
UNION ALL
SELECT 'pilot', person_id, count(*), experience + count(*)
FROM landing JOIN pilots ON flying_airline = support_airline AND flying_tail = support_tail
GROUP BY person_id, experience
UNION ALL
SELECT 'passenger', person_id, sum(distance)::BIGINT, miles + sum(distance)::BIGINT
FROM landing JOIN persons ON location_id = airplane_location AND is_passenger
GROUP BY person_id, miles
