WITH actual AS (SELECT step_id, dataset, fingerprint FROM printed WHERE side = 'actual'),
original AS (
    SELECT a.step_id, dataset, fingerprint
    FROM (SELECT DISTINCT step_id, dataset FROM actual) a JOIN printed b USING (dataset)
    WHERE b.side = 'expected' AND b.step_id = 0
)
SELECT *, 'added' AS category FROM (FROM actual EXCEPT FROM original)
UNION ALL
SELECT *, 'removed' FROM (FROM original EXCEPT FROM actual)
