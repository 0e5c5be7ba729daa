WITH keyed AS (
    SELECT DISTINCT side, step_id, dataset, normal,
           array_to_string([normal[i] FOR i IN key_places], '#') AS row_key
    FROM (
        SELECT *, [lower(replace(coalesce(cells[i], ''), ' ', '')) FOR i IN range(1, width + 1)]
                      AS normal
        FROM laid_out
    )
),
alone AS (FROM keyed QUALIFY count(*) OVER (PARTITION BY side, step_id, dataset, row_key) = 1)
SELECT step_id, dataset, row_key, column_name, e.normal[place] AS expected_value,
       a.normal[place] AS actual_value
FROM (FROM alone WHERE side = 'expected') e
JOIN (FROM alone WHERE side = 'actual') a USING (step_id, dataset, row_key)
JOIN layout_cells USING (dataset)
WHERE expected_value <> actual_value
