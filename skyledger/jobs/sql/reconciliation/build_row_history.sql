WITH steps AS (
    SELECT side, dataset, step_id,
           row_number() OVER series AS place,
           lead(step_id) OVER series AS next_step
    FROM (SELECT DISTINCT side, dataset, step_id FROM printed)
    WINDOW series AS (PARTITION BY side, dataset ORDER BY step_id)
),
held AS (
    SELECT *,
           place - row_number() OVER (
               PARTITION BY side, dataset, fingerprint, copies ORDER BY step_id
           ) AS run
    FROM (SELECT side, dataset, step_id, fingerprint, count(*) AS copies FROM printed GROUP BY ALL)
    JOIN steps USING (side, dataset, step_id)
)
SELECT side, dataset, fingerprint,
       min(step_id) AS from_step,
       if(count(next_step) = count(*), max(next_step), NULL) AS until_step,
       copies
FROM held
GROUP BY side, dataset, fingerprint, copies, run
