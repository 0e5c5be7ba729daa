SELECT airport_id AS origin, deplane_at AS destination, count(*) AS num_tickets,
       count(DISTINCT customer) AS num_customers, sum(cost)::BIGINT AS fare_total,
       (SELECT min(distance) FROM legs WHERE departure = airport_id AND arrival = deplane_at)
           AS direct_distance
FROM tickets JOIN persons ON person_id = customer JOIN airports USING (location_id)
GROUP BY airport_id, deplane_at
