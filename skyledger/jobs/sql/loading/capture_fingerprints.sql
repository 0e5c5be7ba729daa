SELECT dataset,
       lower(replace(array_to_string([coalesce(cells[i], '') FOR i IN range(1, 16)], '#'), ' ', ''))
           AS fingerprint
FROM dumped
