WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
split_rows AS (
    SELECT line_id, file_id, regexp_split_to_array(text, '\r\n|\r|\n') AS parts
    FROM corpus_rows WHERE text IS NOT NULL),
lines AS (
    SELECT line_id, file_id, i - 1 AS piece, parts[i] AS line
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM split_rows)),
toks AS (
    SELECT file_id, regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]+', ' ', 'g')), '[a-z]+') AS w FROM lines),
pos AS (SELECT file_id, w, unnest(range(1, len(w) + 1)) AS i FROM toks),
per_file AS (
    SELECT array_to_string(w[i:i + k - 2], ' ') AS prefix, w[i + k - 1] AS word, file_id, count(*)::BIGINT AS n
    FROM pos, range(2, 6) r(k) WHERE i + k - 1 <= len(w) GROUP BY ALL),
phrases AS (
    SELECT prefix, word, sum(n)::BIGINT AS "count", count(*)::BIGINT AS files, max(n) AS most,
           (array_agg(file_id ORDER BY n DESC, file_id))[1] AS top_file_id
    FROM per_file GROUP BY prefix, word HAVING sum(n) > 2
    QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY sum(n) DESC, word) <= 5)
SELECT prefix, word, "count", files, top_file_id, path AS top_path, most / "count" AS top_share
FROM phrases LEFT JOIN corpus_files ON file_id = top_file_id
