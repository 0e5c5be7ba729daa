WITH sales AS (
    SELECT flight_id, support_airline, support_tail, count(ticket_id) AS num_tickets,
           count(ticket_id) FILTER (coalesce(list_count(seats), 0) = 0) AS seatless_tickets,
           (SELECT count(DISTINCT seat) FROM held_seats h WHERE h.carrier = flight_id)
               AS seats_sold,
           coalesce(sum(cost), 0)::BIGINT AS fare_total
    FROM flights LEFT JOIN tickets ON carrier = flight_id
    GROUP BY flight_id, support_airline, support_tail
)
SELECT flight_id, num_tickets, seatless_tickets, seats_sold, fare_total, seat_capacity,
       seats_sold / seat_capacity AS load_factor, seats_sold > seat_capacity AS oversold,
       CASE WHEN tail_num IS NOT NULL
            THEN (SELECT count(*) FROM persons p WHERE p.location_id = a.location_id)
       END AS num_aboard
FROM sales LEFT JOIN airplanes a ON airline_id = support_airline AND tail_num = support_tail
