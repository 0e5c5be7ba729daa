WITH findings AS (
    SELECT person_id, flying_airline, flying_tail,
           (flying_airline IS NULL) <> (flying_tail IS NULL) AS half_assigned,
           flying_airline IS NOT NULL AND flying_tail IS NOT NULL AND tail_num IS NULL
               AS unknown_airplane,
           tail_num IS NOT NULL
               AND list_contains([lower(held) FOR held IN licenses], lower(plane_type)) IS NOT TRUE
               AS unlicensed,
           tail_num IS NOT NULL AND (p.location_id = a.location_id) IS NOT TRUE AS not_aboard,
           (SELECT count(*) > 1 FROM flights
            WHERE support_airline = airline_id AND support_tail = tail_num) AS several_flights
    FROM pilots
    LEFT JOIN persons p USING (person_id)
    LEFT JOIN airplanes a ON airline_id = flying_airline AND tail_num = flying_tail
)
SELECT person_id, issue, flying_airline, flying_tail
FROM findings UNPIVOT (
    found FOR issue IN (half_assigned, unknown_airplane, unlicensed, not_aboard, several_flights)
)
WHERE found
