SELECT step_id, dataset, nullif(c.expected_rows, 0) AS expected_rows,
       nullif(c.actual_rows, 0) AS actual_rows
FROM captures c
WHERE c.expected_rows <> c.actual_rows
