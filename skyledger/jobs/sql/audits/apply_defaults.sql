SELECT side, step_id, dataset, (width - len(cells))::INT AS omitted,
       [CASE WHEN i <= len(cells) THEN cells[i]
             WHEN dataset = 15 AND i = 3 OR dataset = 17 AND i = 2 THEN '0' END
        FOR i IN range(1, width + 1)] AS cells
FROM laid_out
WHERE len(laid_out.cells) < width
