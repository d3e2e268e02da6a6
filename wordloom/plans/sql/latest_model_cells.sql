WITH old AS (
    SELECT row_key AS prefix,
           CASE WHEN starts_with("column", 'prob:') THEN substr("column", 6) ELSE "column" END AS word,
           arg_max(value, ts)::DOUBLE AS probability, max(ts) AS updated_at, count(*)::BIGINT AS versions
    FROM model_cells GROUP BY row_key, "column")
SELECT * FROM old
