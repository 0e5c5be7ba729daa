-- A route's rows whose leg exists, keeping the first leg_id per sequence.
route_path AS (
    SELECT route_id, sequence, legs.*
    FROM route_paths JOIN legs USING (leg_id)
    QUALIFY row_number() OVER (PARTITION BY route_id, sequence ORDER BY lower(leg_id), leg_id) = 1
)

-- Flights that are airborne or grounded, with their airplane, current leg and next leg.
located AS (
    SELECT f.*, a.speed, a.plane_type, a.location_id AS airplane_location,
           p.departure, p.arrival, p.distance,
           n.arrival AS next_stop, n.distance AS next_distance,
           lower(f.airplane_status) = 'in_flight' AS airborne,
           lower(f.airplane_status) = 'on_ground' AS grounded,
           lower(f.airplane_status) = 'on_ground' AND NOT EXISTS (
               FROM route_path r WHERE r.route_id = f.route_id AND r.sequence > f.progress
           ) AS ended,
           CASE WHEN lower(f.airplane_status) = 'in_flight' THEN NULL
                WHEN f.progress = 0 THEN p.departure
                ELSE p.arrival END AS current_airport,
           CASE lower(a.plane_type) WHEN 'jet' THEN 2 WHEN 'prop' THEN 1 ELSE 0 END - (
               SELECT count(*) FROM pilots
               WHERE flying_airline = a.airline_id AND flying_tail = a.tail_num
           ) AS pilots_lacking
    FROM flights f
    JOIN airplanes a ON a.airline_id = f.support_airline AND a.tail_num = f.support_tail
    JOIN route_path p ON p.route_id = f.route_id AND p.sequence = greatest(f.progress, 1)
    LEFT JOIN route_path n ON n.route_id = f.route_id AND n.sequence - 1 = f.progress
    WHERE lower(f.airplane_status) = 'in_flight' AND f.progress >= 1
       OR lower(f.airplane_status) = 'on_ground' AND f.progress >= 0
)

-- Grounded flights with the location of their current airport.
parked AS (
    SELECT located.*, airports.location_id AS airport_location
    FROM located LEFT JOIN airports ON airport_id = current_airport
    WHERE grounded
)

-- Clock text for every stored time, and for half an hour later.
clock AS (
    SELECT DISTINCT seconds,
           printf('%s%02d:%02d:%02d', if(seconds < 0, '-', ''), abs(seconds) // 3600,
                  abs(seconds) // 60 % 60, abs(seconds) % 60) AS shown
    FROM (SELECT unnest([next_time, next_time + 1800]) AS seconds FROM flights)
    WHERE seconds IS NOT NULL
)

-- The legs that each flight still has to finish, with their projected times.
timetable AS (
    SELECT flight_id, sequence, departure, arrival,
           (first_leaves + sum(duration + 3600) OVER so_far - duration - 3600)::BIGINT AS leaves_at,
           (first_leaves + sum(duration + 3600) OVER so_far - 3600)::BIGINT AS lands_at,
           under_way
    FROM (
        SELECT f.flight_id, p.sequence, p.departure, p.arrival,
               f.airborne AND p.sequence = f.progress AS under_way,
               round(3600 * p.distance::BIGINT / f.speed)::BIGINT AS duration,
               f.next_time - if(f.airborne, round(3600 * f.distance::BIGINT / f.speed)::BIGINT, 0)
                   AS first_leaves
        FROM located f JOIN route_path p USING (route_id)
        WHERE f.next_time IS NOT NULL
          AND (p.sequence > f.progress OR f.airborne AND p.sequence = f.progress)
    )
    WINDOW so_far AS (PARTITION BY flight_id ORDER BY sequence)
)

-- Requests without their redeliveries.
calls AS (SELECT DISTINCT * FROM requests)

-- The lower-cased locations that an airport or airplane has.
owned_locations AS (
    SELECT lower(location_id) FROM airports WHERE location_id IS NOT NULL
    UNION
    SELECT lower(location_id) FROM airplanes WHERE location_id IS NOT NULL
)

-- Each lower-cased seat that a ticket holds, once.
held_seats AS (
    SELECT DISTINCT ticket_id, carrier, customer, lower(seat) AS seat
    FROM (SELECT *, unnest(seats) AS seat FROM tickets)
    WHERE seat IS NOT NULL
)

-- Snapshot rows of the two sides with their fingerprints.
printed AS (
    SELECT *,
           lower(replace(array_to_string(
               [coalesce(cell, '') FOR cell IN list_resize(cells, greatest(len(cells), 15))], '#'
           ), ' ', '')) AS fingerprint
    FROM snapshot_rows
    WHERE side IN ('expected', 'actual')
)

-- Fingerprints that only one side of a capture has.
one_sided AS (
    SELECT DISTINCT step_id, dataset, fingerprint,
           if(side = 'expected', 'missing', 'extra') AS category
    FROM printed a
    WHERE NOT EXISTS (
        FROM printed b
        WHERE b.step_id = a.step_id AND b.dataset = a.dataset
          AND b.fingerprint = a.fingerprint AND b.side <> a.side
    )
)

-- Every capture with its row counts and its numbers of missing and extra fingerprints.
captures AS (
    SELECT *, expected_rows = actual_rows AND missing = 0 AND extra = 0 AS passed
    FROM (
        SELECT step_id, dataset,
               count(*) FILTER (side = 'expected') AS expected_rows,
               count(*) FILTER (side = 'actual') AS actual_rows,
               count(DISTINCT fingerprint) FILTER (category = 'missing') AS missing,
               count(DISTINCT fingerprint) FILTER (category = 'extra') AS extra
        FROM printed LEFT JOIN one_sided USING (step_id, dataset, fingerprint)
        GROUP BY ALL
    )
)

-- Every expected capture under each case that covers it.
covered AS (
    SELECT DISTINCT step_id, dataset, case_label, case_name, passed
    FROM captures JOIN check_cases
      ON step_id BETWEEN base_step_id AND base_step_id::HUGEINT + number_of_steps - 1
    WHERE expected_rows > 0 AND case_label IS NOT NULL AND case_name IS NOT NULL
)

-- The dumped tables. A cell is written as name, length or type, and marks: K for key, ! for
-- required and + for positive.
layouts (dataset, table_name, cell_specs) AS (
    VALUES
    (10, 'airline', ['airline_id 50 K', 'revenue int']),
    (11, 'location', ['location_id 50 K']),
    (12, 'airplane', ['airline_id 50 K', 'tail_num 50 K', 'seat_capacity int !+', 'speed int !+',
                      'location_id 50', 'plane_type 100', 'skids bool', 'propellers int',
                      'jet_engines int']),
    (13, 'airport', ['airport_id 3 K', 'airport_name 200', 'city 100 !', 'state 2 !',
                     'location_id 50']),
    (14, 'person', ['person_id 50 K', 'first_name 100 !', 'last_name 100', 'location_id 50 !']),
    (15, 'pilot', ['person_id 50 K', 'tax_id 50 !', 'experience int', 'flying_airline 50',
                   'flying_tail 50']),
    (16, 'pilot_licenses', ['person_id 50 K', 'license 100 K']),
    (17, 'passenger', ['person_id 50 K', 'miles int']),
    (18, 'leg', ['leg_id 50 K', 'distance int !', 'departure 3 !', 'arrival 3 !']),
    (19, 'route', ['route_id 50 K']),
    (20, 'route_path', ['route_id 50 K', 'leg_id 50 K', 'sequence int K+']),
    (21, 'flight', ['flight_id 50 K', 'route_id 50 !', 'support_airline 50', 'support_tail 50',
                    'progress int', 'airplane_status 100', 'next_time time']),
    (22, 'ticket', ['ticket_id 50 K', 'cost int', 'carrier 50 !', 'customer 50 !',
                    'deplane_at 3 !']),
    (23, 'ticket_seats', ['ticket_id 50 K', 'seat_number 50 K'])
)

-- One row per cell of a dumped table.
layout_cells AS (
    SELECT dataset, place, split_part(spec, ' ', 1) AS column_name,
           split_part(spec, ' ', 2) AS kind, split_part(spec, ' ', 3) AS marks
    FROM (
        SELECT dataset, unnest(cell_specs) AS spec, generate_subscripts(cell_specs, 1) AS place
        FROM layouts
    )
)

-- Snapshot rows that have a layout, with its width and the places of its key cells.
laid_out AS (
    SELECT *
    FROM printed JOIN (
        SELECT dataset, count(*) AS width,
               list(place ORDER BY place) FILTER (marks LIKE '%K%') AS key_places
        FROM layout_cells
        GROUP BY dataset
    ) USING (dataset)
)

-- The stored tables as the rows of a text dump.
dumped (dataset, cells) AS (
    SELECT 10, [airline_id, revenue::TEXT] FROM airlines
    UNION ALL SELECT 11, [location_id] FROM (
        SELECT location_id FROM airports
        UNION SELECT location_id FROM airplanes
        UNION SELECT location_id FROM persons
    ) WHERE location_id IS NOT NULL
    UNION ALL SELECT 12, [airline_id, tail_num, seat_capacity::TEXT, speed::TEXT, location_id,
                          plane_type, skids::INT::TEXT, propellers::TEXT, jet_engines::TEXT]
        FROM airplanes
    UNION ALL SELECT 13, [airport_id, airport_name, city, state, location_id] FROM airports
    UNION ALL SELECT 14, [person_id, first_name, last_name, location_id] FROM persons
    UNION ALL SELECT 15, [person_id, tax_id, experience::TEXT, flying_airline, flying_tail]
        FROM pilots
    UNION ALL SELECT 16, [person_id, held] FROM pilots, unnest(licenses) t(held)
        WHERE held IS NOT NULL
    UNION ALL SELECT 17, [person_id, miles::TEXT] FROM persons WHERE is_passenger
    UNION ALL SELECT 18, [leg_id, distance::TEXT, departure, arrival] FROM legs
    UNION ALL SELECT 19, [route_id]
        FROM (SELECT route_id FROM route_paths UNION SELECT route_id FROM flights)
    UNION ALL SELECT 20, [route_id, leg_id, sequence::TEXT] FROM route_paths
    UNION ALL SELECT 21, [flight_id, route_id, support_airline, support_tail, progress::TEXT,
                          airplane_status, shown]
        FROM flights LEFT JOIN clock ON seconds = next_time
    UNION ALL SELECT 22, [ticket_id, cost::TEXT, carrier, customer, deplane_at] FROM tickets
    UNION ALL SELECT 23, [ticket_id, seat] FROM tickets, unnest(seats) t(seat)
        WHERE seat IS NOT NULL
)
