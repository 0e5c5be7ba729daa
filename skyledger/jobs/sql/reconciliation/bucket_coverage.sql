SELECT step_id - step_id % if(step_id < 600, 20, 50) AS bucket, count(*) AS num_steps
FROM (SELECT DISTINCT step_id FROM snapshot_rows WHERE side = 'expected')
GROUP BY bucket
