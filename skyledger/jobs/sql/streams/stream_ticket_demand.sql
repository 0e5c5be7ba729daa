SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, a.airport_id,
       count(*) AS num_requests, sum(cost)::BIGINT AS fare_total
FROM calls c JOIN airports a ON lower(a.airport_id) = lower(c.airport_id)
WHERE operation = 'purchase_ticket_and_seat' AND requested_at IS NOT NULL
GROUP BY ALL
