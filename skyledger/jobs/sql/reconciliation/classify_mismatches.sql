SELECT step_id, dataset,
       if(expected_rows <> actual_rows, 'result_set_size', 'attribute_values') AS error_category
FROM captures
WHERE NOT passed
