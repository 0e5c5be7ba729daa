WITH checked AS (
    SELECT side, step_id, dataset, column_name, cells[place] AS cell,
           CASE WHEN cell IS NULL THEN if(regexp_matches(marks, '[K!]'), 'not_null', NULL)
                WHEN kind = 'int' AND NOT regexp_full_match(cell, '-?[0-9]+') THEN 'type'
                WHEN kind = 'int' AND try_cast(cell AS INT) IS NULL THEN 'type'
                WHEN kind = 'bool' AND cell NOT IN ('0', '1') THEN 'type'
                WHEN kind = 'time' AND NOT regexp_full_match(cell, '[0-9]{1,3}(:[0-5][0-9]){2}')
                    THEN 'type'
                WHEN length(cell) > try_cast(kind AS INT) THEN 'length'
                WHEN contains(marks, '+') AND try_cast(cell AS INT) <= 0 THEN 'positive'
           END AS rule
    FROM laid_out JOIN layout_cells USING (dataset)
    UNION ALL
    SELECT side, step_id, dataset, '*', NULL, 'width' FROM laid_out WHERE len(cells) > width
)
SELECT side, step_id, dataset, column_name, rule, cell, count(*) AS row_count
FROM checked
WHERE rule IS NOT NULL
GROUP BY ALL
