WITH origins AS (
    SELECT route_id, arg_min(departure, sequence) AS origin FROM route_path GROUP BY route_id
)
SELECT origin, deplane_at AS destination, count(*) AS approx_tickets
FROM tickets JOIN flights ON flight_id = carrier JOIN origins USING (route_id)
GROUP BY origin, deplane_at
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
