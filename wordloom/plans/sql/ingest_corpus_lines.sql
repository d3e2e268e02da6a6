WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
SELECT line_id, file_id, line_no, text, written_at, loaded_at FROM corpus_rows WHERE text IS NOT NULL
