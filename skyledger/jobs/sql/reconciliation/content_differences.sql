SELECT step_id, dataset, fingerprint, category FROM one_sided
