WITH moments AS (
    SELECT arrival, lands_at,
           count(*) OVER (
               PARTITION BY arrival ORDER BY lands_at RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW
           ) AS present
    FROM timetable
)
SELECT arrival AS airport_id, count(*) AS num_landings, max(present) AS peak_flights,
       first(lands_at ORDER BY present DESC, lands_at) AS peak_at
FROM moments
GROUP BY arrival
