WITH sorted_out AS (
    SELECT *, requested_at IS NOT NULL AND operation IN (
               'add_airplane', 'add_airport', 'add_person', 'offer_flight',
               'purchase_ticket_and_seat', 'add_update_leg', 'start_route', 'extend_route',
               'flight_landing', 'flight_takeoff', 'passengers_board', 'passengers_disembark',
               'recycle_crew', 'retire_flight', 'flight_action', 'grant_pilot_license',
               'assign_pilot', 'remove_passenger_role', 'remove_pilot_role', 'delete_airplane',
               'rename_airplane', 'rename_flight', 'rename_airport'
           ) AS usable
    FROM calls
)
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_date, operation,
       count(*) FILTER (usable) AS accepted, count(*) FILTER (NOT usable) AS quarantined,
       min(request_seq) AS first_seq, max(request_seq) AS last_seq
FROM sorted_out
GROUP BY ALL
