WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
split_rows AS (
    SELECT line_id, file_id, regexp_split_to_array(text, '\r\n|\r|\n') AS parts
    FROM corpus_rows WHERE text IS NOT NULL),
lines AS (
    SELECT line_id, file_id, i - 1 AS piece, parts[i] AS line
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM split_rows)),
toks AS (
    SELECT line_id, piece, regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]+', ' ', 'g')), '[a-z]+') AS w FROM lines),
pos AS (SELECT line_id, piece, w, unnest(range(1, len(w) + 1)) AS i FROM toks)
SELECT line_id, piece::BIGINT AS piece, (i - 1)::BIGINT AS pos, k::BIGINT AS n,
       array_to_string(w[i:i + k - 1], ' ') AS phrase
       FROM pos, range(1, 6) r(k) WHERE i + k - 1 <= len(w)
