WITH hub AS (
    SELECT departure FROM legs GROUP BY departure
    ORDER BY count(*) DESC, lower(departure), departure LIMIT 1
),
held AS (
    SELECT flight_id FROM located
    WHERE current_airport = (FROM hub) AND NOT ended AND next_time BETWEEN 25200 AND 43200
),
marked AS (SELECT *, flight_id IN (FROM held) AS delayed FROM flights)
SELECT flight_id, delayed, seconds AS next_time, shown AS next_clock
FROM marked LEFT JOIN clock ON seconds = next_time + if(delayed, 1800, 0)
