-- Per row: its key, and maps from column names to the values that each kind of rule looks at.
WITH described (table_name, key, given, room, numbers, claims) AS (
    SELECT 'airlines', [airline_id],
           MAP {'airline_id': airline_id},
           MAP {'airline_id': 50 - length(airline_id)},
           MAP {}::MAP(VARCHAR, INTEGER),
           MAP {'airline_id': [airline_id]}
    FROM airlines
    UNION ALL
    SELECT 'airports', [airport_id],
           MAP {'airport_id': airport_id, 'city': city, 'state': state},
           MAP {'airport_id': 3 - length(airport_id), 'airport_name': 200 - length(airport_name),
                'city': 100 - length(city), 'state': 2 - length(state),
                'location_id': 50 - length(location_id)},
           MAP {},
           MAP {'airport_id': [airport_id], 'location_id': [location_id]}
    FROM airports
    UNION ALL
    SELECT 'legs', [leg_id],
           MAP {'leg_id': leg_id, 'distance': distance::TEXT, 'departure': departure,
                'arrival': arrival},
           MAP {'leg_id': 50 - length(leg_id), 'departure': 3 - length(departure),
                'arrival': 3 - length(arrival)},
           MAP {'distance': distance},
           MAP {'leg_id': [leg_id], 'departure,arrival': [departure, arrival]}
    FROM legs
    UNION ALL
    SELECT 'route_paths', [route_id, leg_id, sequence::TEXT],
           MAP {'route_id': route_id, 'leg_id': leg_id, 'sequence': sequence::TEXT},
           MAP {'route_id': 50 - length(route_id), 'leg_id': 50 - length(leg_id)},
           MAP {'sequence': sequence},
           MAP {'route_id,leg_id,sequence': [route_id, leg_id, sequence::TEXT],
                'route_id,sequence': [route_id, sequence::TEXT]}
    FROM route_paths
    UNION ALL
    SELECT 'airplanes', [airline_id, tail_num],
           MAP {'airline_id': airline_id, 'tail_num': tail_num,
                'seat_capacity': seat_capacity::TEXT, 'speed': speed::TEXT},
           MAP {'airline_id': 50 - length(airline_id), 'tail_num': 50 - length(tail_num),
                'location_id': 50 - length(location_id), 'plane_type': 100 - length(plane_type)},
           MAP {'seat_capacity': seat_capacity, 'speed': speed,
                'jet_engines': if(lower(plane_type) = 'jet', jet_engines, NULL),
                'propellers': if(lower(plane_type) = 'prop', propellers, NULL)},
           MAP {'airline_id,tail_num': [airline_id, tail_num], 'location_id': [location_id]}
    FROM airplanes
    UNION ALL
    SELECT 'flights', [flight_id],
           MAP {'flight_id': flight_id, 'route_id': route_id,
                'progress': if(unassigned, '', progress::TEXT),
                'airplane_status': if(unassigned, '', airplane_status),
                'next_time': if(unassigned, '', next_time::TEXT)},
           MAP {'flight_id': 50 - length(flight_id), 'route_id': 50 - length(route_id),
                'support_airline': 50 - length(support_airline),
                'support_tail': 50 - length(support_tail),
                'airplane_status': 100 - length(airplane_status)},
           MAP {},
           MAP {'flight_id': [flight_id]}
    FROM (SELECT *, support_airline IS NULL OR support_tail IS NULL AS unassigned FROM flights)
    UNION ALL
    SELECT 'persons', [person_id],
           MAP {'person_id': person_id, 'first_name': first_name, 'location_id': location_id,
                'is_passenger': is_passenger::TEXT},
           MAP {'person_id': 50 - length(person_id), 'first_name': 100 - length(first_name),
                'last_name': 100 - length(last_name), 'location_id': 50 - length(location_id)},
           MAP {},
           MAP {'person_id': [person_id]}
    FROM persons
    UNION ALL
    SELECT 'pilots', [person_id],
           MAP {'person_id': person_id, 'tax_id': tax_id},
           MAP {'person_id': 50 - length(person_id), 'tax_id': 50 - length(tax_id),
                'flying_airline': 50 - length(flying_airline),
                'flying_tail': 50 - length(flying_tail),
                'licenses': 100 - list_max([length(license) FOR license IN licenses])},
           MAP {},
           MAP {'person_id': [person_id], 'tax_id': [tax_id]}
    FROM pilots
    UNION ALL
    SELECT 'tickets', [ticket_id],
           MAP {'ticket_id': ticket_id, 'carrier': carrier, 'customer': customer,
                'deplane_at': deplane_at},
           MAP {'ticket_id': 50 - length(ticket_id), 'carrier': 50 - length(carrier),
                'customer': 50 - length(customer), 'deplane_at': 3 - length(deplane_at),
                'seats': 50 - list_max([length(seat) FOR seat IN seats])},
           MAP {},
           MAP {'ticket_id': [ticket_id]}
    FROM tickets
),
broken (table_name, key, rule, column_name) AS (
    SELECT table_name, key, 'not_null', entry.key
    FROM (SELECT table_name, key, unnest(map_entries(given)) AS entry FROM described)
    WHERE entry.value IS NULL
    UNION ALL
    SELECT table_name, key, 'length', entry.key
    FROM (SELECT table_name, key, unnest(map_entries(room)) AS entry FROM described)
    WHERE entry.value < 0
    UNION ALL
    SELECT table_name, key, 'positive', entry.key
    FROM (SELECT table_name, key, unnest(map_entries(numbers)) AS entry FROM described)
    WHERE entry.value <= 0
    UNION ALL
    SELECT table_name, key, 'unique', entry.key
    FROM (SELECT table_name, key, unnest(map_entries(claims)) AS entry FROM described)
    WHERE list_count(entry.value) = len(entry.value)
    QUALIFY count(*) OVER (
        PARTITION BY table_name, entry.key, [lower(part) FOR part IN entry.value]
    ) > 1
)
SELECT table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3, rule, column_name
FROM broken
