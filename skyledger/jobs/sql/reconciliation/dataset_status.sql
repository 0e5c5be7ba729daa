WITH statuses (status) AS (
    VALUES ('row_count_errors_initial_state'), ('row_count_errors_test_cases'),
           ('column_errors_initial_state'), ('column_errors_test_cases'), ('fully_correct')
),
worst AS (
    SELECT dataset,
           CASE WHEN bool_or(expected_rows <> actual_rows AND step_id = 0)
                    THEN 'row_count_errors_initial_state'
                WHEN bool_or(expected_rows <> actual_rows) THEN 'row_count_errors_test_cases'
                WHEN bool_or(missing + extra > 0 AND step_id = 0) THEN 'column_errors_initial_state'
                WHEN bool_or(missing + extra > 0) THEN 'column_errors_test_cases'
                ELSE 'fully_correct' END AS status
    FROM captures
    GROUP BY dataset
)
SELECT status, nullif(count(dataset), 0) AS number_affected,
       string_agg(dataset, ',' ORDER BY dataset) AS datasets_affected
FROM statuses LEFT JOIN worst USING (status)
GROUP BY status
