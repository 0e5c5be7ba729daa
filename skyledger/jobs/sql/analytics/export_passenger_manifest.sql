SELECT row_number() OVER (
           ORDER BY lower(carrier), carrier, lower(full_name) NULLS LAST, full_name,
                    lower(ticket_id), ticket_id
       ) AS line_number, *
FROM (
    SELECT carrier, ticket_id, coalesce(last_name || ', ' || first_name, first_name) AS full_name,
           city || ', ' || state AS destination,
           (SELECT string_agg(seat, ',' ORDER BY lower(seat), seat) FROM unnest(seats) t(seat))
               AS seat_list
    FROM tickets
    LEFT JOIN persons ON person_id = customer
    LEFT JOIN airports ON airport_id = deplane_at
)
