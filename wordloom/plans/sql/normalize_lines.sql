WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
split_rows AS (
    SELECT line_id, file_id, regexp_split_to_array(text, '\r\n|\r|\n') AS parts
    FROM corpus_rows WHERE text IS NOT NULL),
lines AS (
    SELECT line_id, file_id, i - 1 AS piece, parts[i] AS line
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM split_rows))
SELECT line_id, piece::BIGINT AS piece, lower(trim(regexp_replace(line, '[^a-zA-Z]+', ' ', 'g'))) AS line FROM lines
