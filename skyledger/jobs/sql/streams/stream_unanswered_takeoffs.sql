SELECT request_seq, lower(t.flight_id) AS flight_id, requested_at
FROM calls t
WHERE operation = 'flight_takeoff' AND t.flight_id IS NOT NULL AND requested_at IS NOT NULL
  AND NOT EXISTS (
      FROM calls l
      WHERE l.operation = 'flight_landing' AND lower(l.flight_id) = lower(t.flight_id)
        AND epoch_us(l.requested_at) - epoch_us(t.requested_at) BETWEEN 1 AND 86400000000
  )
