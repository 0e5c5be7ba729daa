SELECT carrier, seat AS seat_number, count(*) AS num_tickets,
       count(DISTINCT customer) AS num_customers,
       string_agg(ticket_id, ',' ORDER BY lower(ticket_id), ticket_id) AS ticket_list
FROM held_seats
GROUP BY carrier, seat
HAVING count(*) > 1
