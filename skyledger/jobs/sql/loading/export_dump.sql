SELECT 0::BIGINT AS step_id, dataset, 'expected' AS side, cells FROM dumped
