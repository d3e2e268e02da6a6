WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
SELECT count(*)::BIGINT AS total_lines, coalesce(sum(len(regexp_split_to_array(text, '\r\n|\r|\n'))), 0)::BIGINT AS physical_lines FROM corpus_rows
