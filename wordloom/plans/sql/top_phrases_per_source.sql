WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
split_rows AS (
    SELECT line_id, file_id, regexp_split_to_array(text, '\r\n|\r|\n') AS parts
    FROM corpus_rows WHERE text IS NOT NULL),
lines AS (
    SELECT line_id, file_id, i - 1 AS piece, parts[i] AS line
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM split_rows)),
src AS (
    SELECT l.line, lower(trim(f.source)) AS source FROM lines l LEFT JOIN corpus_files f ON f.file_id = l.file_id),
toks AS (
    SELECT source, regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]+', ' ', 'g')), '[a-z]+') AS w FROM src),
pos AS (SELECT source, w, unnest(range(1, len(w) + 1)) AS i FROM toks),
counts AS (
    SELECT source, array_to_string(w[i:i + k - 1], ' ') AS phrase, count(*)::BIGINT AS "count"
    FROM pos, range(1, 6) r(k) WHERE i + k - 1 <= len(w) GROUP BY 1, 2)
SELECT source, rank, phrase, "count" FROM (
       SELECT source, row_number() OVER (PARTITION BY source ORDER BY "count" DESC, phrase)::BIGINT AS rank, phrase, "count"
       FROM counts) WHERE rank <= 10
