SELECT l.leg_id, coalesce(arg_max(c.distance, request_seq), l.distance) AS distance,
       max(request_seq) AS last_seq, count(request_seq) AS num_corrections
FROM legs l
LEFT JOIN (FROM calls WHERE operation = 'add_update_leg' AND distance > 0) c
  ON list_sort([lower(c.departure), lower(c.arrival)])
   = list_sort([lower(l.departure), lower(l.arrival)])
GROUP BY l.leg_id, l.distance
