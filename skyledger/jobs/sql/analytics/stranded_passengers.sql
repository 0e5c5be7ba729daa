WITH travelling AS (
    SELECT t.*, f.*, p.location_id AS holder_location
    FROM tickets t JOIN located f ON flight_id = carrier JOIN persons p ON person_id = customer
    WHERE NOT EXISTS (FROM airports WHERE airport_id = deplane_at AND location_id = p.location_id)
),
collected AS (
    SELECT ticket_id
    FROM travelling t
    JOIN route_path pickup ON pickup.route_id = t.route_id AND pickup.sequence > t.progress
    JOIN airports ON airport_id = pickup.departure AND location_id = holder_location
    JOIN route_path goal
      ON goal.route_id = t.route_id AND goal.sequence >= pickup.sequence
     AND goal.arrival = deplane_at
    UNION
    SELECT ticket_id FROM travelling WHERE holder_location = airplane_location
),
visits AS (
    SELECT ticket_id, bool_or(p.sequence > t.progress) AS ahead
    FROM travelling t JOIN route_path p ON p.route_id = t.route_id AND p.arrival = deplane_at
    GROUP BY ticket_id
)
FROM (
    SELECT ticket_id, carrier, customer, deplane_at,
           CASE WHEN ahead IS NULL THEN 'off_route'
                WHEN NOT ahead AND deplane_at <> if(airborne, arrival, current_airport)
                    THEN 'passed'
                WHEN ticket_id NOT IN (FROM collected) THEN 'not_collected' END AS problem
    FROM travelling LEFT JOIN visits USING (ticket_id)
)
WHERE problem IS NOT NULL
