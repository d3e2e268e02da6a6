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
occ AS (
    SELECT file_id, array_to_string(w[i:i + k - 1], ' ') AS phrase
    FROM pos, range(1, 6) r(k) WHERE i + k - 1 <= len(w)),
vol AS (
    SELECT file_id, sum(len(w))::BIGINT AS tokens FROM toks GROUP BY file_id),
ph AS (SELECT file_id, count(*)::BIGINT AS phrases, count(DISTINCT phrase)::BIGINT AS distinct_phrases FROM occ GROUP BY file_id),
fl AS (SELECT file_id, count(*)::BIGINT AS lines, count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_lines
       FROM corpus_rows GROUP BY file_id)
SELECT fl.file_id, f.path, fl.lines, fl.null_lines, coalesce(vol.tokens, 0)::BIGINT AS tokens,
       coalesce(ph.phrases, 0)::BIGINT AS phrases, coalesce(ph.distinct_phrases, 0)::BIGINT AS distinct_phrases,
       coalesce(ph.phrases, 0)::DOUBLE / (SELECT count(*) FROM occ) AS share
       FROM fl LEFT JOIN vol USING (file_id) LEFT JOIN ph USING (file_id) LEFT JOIN corpus_files f USING (file_id)
