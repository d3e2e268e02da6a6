WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
SELECT line_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS tokens FROM corpus_rows WHERE text IS NOT NULL
