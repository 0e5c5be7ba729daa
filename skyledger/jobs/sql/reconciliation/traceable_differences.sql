SELECT case_label, case_name, step_id, table_name, category AS error_category, fingerprint
FROM one_sided
JOIN layouts USING (dataset)
JOIN check_cases ON step_id >= base_step_id AND step_id < base_step_id::HUGEINT + number_of_steps
ORDER BY lower(case_label) NULLS FIRST, case_label, step_id, fingerprint
