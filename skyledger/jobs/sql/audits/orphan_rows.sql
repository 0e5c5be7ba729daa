WITH foreign_keys (dataset, places, parent_dataset) AS (
    VALUES (12, [1], 10), (12, [5], 11), (13, [5], 11), (14, [4], 11), (15, [1], 14),
           (15, [4, 5], 12), (16, [1], 15), (17, [1], 14), (18, [3], 13), (18, [4], 13),
           (20, [1], 19), (20, [2], 18), (21, [2], 19), (21, [3, 4], 12), (22, [3], 21),
           (22, [4], 14), (22, [5], 13), (23, [1], 22)
),
children AS (
    SELECT side, step_id, dataset, column_name, parent_dataset,
           [lower(cells[i]) FOR i IN places] AS id
    FROM laid_out JOIN foreign_keys USING (dataset) JOIN layout_cells USING (dataset)
    WHERE place = places[1]
),
parents AS (
    SELECT side, step_id, dataset AS parent_dataset, [lower(cells[i]) FOR i IN key_places] AS id
    FROM laid_out
)
SELECT side, step_id, dataset, column_name, id[1] AS ref_1, id[2] AS ref_2, parent_dataset,
       count(*) AS row_count
FROM children
SEMI JOIN parents captured USING (side, step_id, parent_dataset)
ANTI JOIN parents USING (side, step_id, parent_dataset, id)
WHERE list_count(id) = len(id)
GROUP BY ALL
