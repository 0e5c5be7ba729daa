WITH keyed AS (
    SELECT *, 'primary' AS constraint_name, [lower(cells[i]) FOR i IN key_places] AS id
    FROM laid_out
    UNION ALL
    SELECT *, 'tax_id', [lower(cells[2])] FROM laid_out WHERE dataset = 15
)
SELECT side, step_id, dataset, constraint_name, id[1] AS key_1, id[2] AS key_2, id[3] AS key_3,
       count(*) AS row_count, count(DISTINCT cells) AS versions
FROM keyed
WHERE list_count(id) = len(id)
GROUP BY ALL
HAVING count(*) > 1
