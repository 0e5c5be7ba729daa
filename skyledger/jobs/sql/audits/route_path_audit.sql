SELECT route_id, sequence, 'unknown_leg' AS issue FROM route_paths ANTI JOIN legs USING (leg_id)
UNION
SELECT route_id, sequence, 'repeated_sequence' FROM route_paths
GROUP BY route_id, sequence HAVING count(*) > 1
UNION
SELECT route_id, sequence, 'gap' FROM route_paths a
WHERE sequence > 1
  AND NOT EXISTS (FROM route_paths b WHERE b.route_id = a.route_id AND b.sequence = a.sequence - 1)
UNION
SELECT route_id, sequence, 'disconnected' FROM route_path
QUALIFY departure <> lag(arrival) OVER (PARTITION BY route_id ORDER BY sequence)
