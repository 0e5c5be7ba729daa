WITH ahead AS (
    SELECT flight_id, p.*
    FROM located f JOIN route_path p USING (route_id)
    WHERE p.sequence > progress OR airborne AND p.sequence = progress
),
riders AS (
    SELECT flight_id, person_id, miles, current_airport,
           EXISTS (
               FROM tickets
               WHERE carrier = flight_id AND customer = person_id AND deplane_at = current_airport
           ) AS arrived,
           (SELECT min(sequence) FROM ahead a JOIN tickets
              ON carrier = a.flight_id AND deplane_at = a.arrival
            WHERE a.flight_id = f.flight_id AND customer = person_id) AS last_leg
    FROM located f JOIN persons ON location_id = airplane_location AND is_passenger
)
SELECT r.flight_id, person_id, count(sequence) AS legs_to_fly,
       coalesce(sum(distance), 0)::BIGINT AS miles_to_earn,
       coalesce(arg_max(arrival, sequence), current_airport) AS exit_airport,
       miles + miles_to_earn AS projected_balance
FROM riders r LEFT JOIN ahead a
  ON a.flight_id = r.flight_id AND sequence <= if(arrived, 0, coalesce(last_leg, 2147483647))
GROUP BY r.flight_id, person_id, miles, current_airport
