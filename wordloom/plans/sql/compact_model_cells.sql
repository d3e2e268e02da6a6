SELECT row_key, "column", arg_max(value, ts) AS value, max(ts) AS ts FROM model_cells GROUP BY row_key, "column"
