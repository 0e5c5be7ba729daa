SELECT step_id, dataset, case_label, case_name FROM covered
