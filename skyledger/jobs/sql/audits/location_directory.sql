WITH counted AS (
    SELECT location_id,
           (SELECT count(*) FROM airports t WHERE t.location_id = l.location_id) AS num_airports,
           (SELECT count(*) FROM airplanes t WHERE t.location_id = l.location_id) AS num_airplanes,
           (SELECT count(*) FROM persons t WHERE t.location_id = l.location_id) AS num_persons
    FROM (
        SELECT location_id FROM airports
        UNION SELECT location_id FROM airplanes
        UNION SELECT location_id FROM persons
    ) l
    WHERE location_id IS NOT NULL
)
SELECT location_id,
       CASE num_airports + num_airplanes
            WHEN 0 THEN 'unowned'
            WHEN 1 THEN if(num_airports = 1, 'airport', 'airplane')
            ELSE 'shared' END AS kind,
       num_airports, num_airplanes, num_persons
FROM counted
