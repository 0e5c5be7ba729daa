WITH used (table_name, column_name, parent_table, id) AS (
    SELECT 'airplanes', 'airline_id', 'airlines', [airline_id] FROM airplanes
    UNION ALL SELECT 'legs', 'departure', 'airports', [departure] FROM legs
    UNION ALL SELECT 'legs', 'arrival', 'airports', [arrival] FROM legs
    UNION ALL SELECT 'route_paths', 'leg_id', 'legs', [leg_id] FROM route_paths
    UNION ALL SELECT 'flights', 'route_id', 'route_paths', [route_id] FROM flights
    UNION ALL SELECT 'flights', 'support_airline', 'airplanes', [support_airline, support_tail]
        FROM flights
    UNION ALL SELECT 'pilots', 'person_id', 'persons', [person_id] FROM pilots
    UNION ALL SELECT 'pilots', 'flying_airline', 'airplanes', [flying_airline, flying_tail]
        FROM pilots
    UNION ALL SELECT 'tickets', 'carrier', 'flights', [carrier] FROM tickets
    UNION ALL SELECT 'tickets', 'customer', 'persons', [customer] FROM tickets
    UNION ALL SELECT 'tickets', 'deplane_at', 'airports', [deplane_at] FROM tickets
),
known (parent_table, id) AS (
    SELECT 'airlines', [airline_id] FROM airlines
    UNION ALL SELECT 'airports', [airport_id] FROM airports
    UNION ALL SELECT 'legs', [leg_id] FROM legs
    UNION ALL SELECT 'route_paths', [route_id] FROM route_paths
    UNION ALL SELECT 'airplanes', [airline_id, tail_num] FROM airplanes
    UNION ALL SELECT 'persons', [person_id] FROM persons
    UNION ALL SELECT 'flights', [flight_id] FROM flights
)
SELECT table_name, column_name, parent_table, id[1] AS key_1, id[2] AS key_2, count(*) AS row_count
FROM used ANTI JOIN known USING (parent_table, id)
WHERE list_count(id) = len(id)
GROUP BY ALL
