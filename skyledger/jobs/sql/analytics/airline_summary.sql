WITH income AS (
    SELECT support_airline AS airline_id, count(*) AS num_tickets,
           count(DISTINCT customer) AS num_customers, sum(cost) AS fares, count(cost) AS priced
    FROM flights JOIN tickets ON carrier = flight_id
    GROUP BY support_airline
)
SELECT airline_id, revenue,
       (SELECT count(*) FROM airplanes p WHERE p.airline_id = a.airline_id) AS num_airplanes,
       (SELECT coalesce(sum(seat_capacity), 0)::BIGINT FROM airplanes p
        WHERE p.airline_id = a.airline_id) AS total_capacity,
       (SELECT count(*) FROM pilots WHERE flying_airline = a.airline_id) AS num_pilots,
       (SELECT count(*) FROM flights WHERE support_airline = a.airline_id) AS num_flights,
       coalesce(num_tickets, 0) AS num_tickets, coalesce(num_customers, 0) AS num_customers,
       coalesce(fares, 0)::BIGINT AS fare_total,
       (round(100 * fares / priced)::BIGINT * 0.01)::DECIMAL(20, 2) AS mean_fare
FROM airlines a LEFT JOIN income USING (airline_id)
