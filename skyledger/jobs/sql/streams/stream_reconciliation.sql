SELECT step_id, dataset, expected_rows, actual_rows, missing, extra, passed FROM captures
