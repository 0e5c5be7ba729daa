SELECT flight_id, route_id, airline_id || '/' || tail_num AS airplane, shown AS next_time,
       coalesce(jet_engines, propellers, 0) AS engines
FROM flights
JOIN airplanes ON airline_id = support_airline AND tail_num = support_tail
JOIN clock ON seconds = next_time
WHERE (contains(lower(route_id), '_express_') OR contains(lower(route_id), '_shuttle_'))
  AND seconds BETWEEN 21600 AND 64800
  AND lower(plane_type) IN ('jet', 'prop')
  AND location_id IS NOT NULL
  AND (speed >= 400 OR NOT skids)
