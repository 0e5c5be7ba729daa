SELECT a.flight_id, a.sequence, a.arrival AS airport_id, count(b.flight_id) AS num_connections,
       min(b.leaves_at - a.lands_at) AS shortest_layover
FROM timetable a
LEFT JOIN (FROM timetable WHERE NOT under_way) b
  ON b.departure = a.arrival AND b.flight_id <> a.flight_id
 AND b.leaves_at >= a.lands_at + 1800 AND b.leaves_at <= a.lands_at + 10800
GROUP BY ALL
