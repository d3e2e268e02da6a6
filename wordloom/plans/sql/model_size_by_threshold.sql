WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
split_rows AS (
    SELECT line_id, file_id, regexp_split_to_array(text, '\r\n|\r|\n') AS parts
    FROM corpus_rows WHERE text IS NOT NULL),
lines AS (
    SELECT line_id, file_id, i - 1 AS piece, parts[i] AS line
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM split_rows)),
toks AS (
    SELECT regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]+', ' ', 'g')), '[a-z]+') AS w FROM lines),
pos AS (SELECT w, unnest(range(1, len(w) + 1)) AS i FROM toks),
ngram AS (
    SELECT array_to_string(w[i:i + k - 1], ' ') AS phrase, count(*)::BIGINT AS "count"
    FROM pos, range(1, 6) r(k) WHERE i + k - 1 <= len(w) GROUP BY 1),
cont AS (SELECT regexp_extract(phrase, '^(.*) ([^ ]+)$', 1) AS prefix, "count" FROM ngram WHERE contains(phrase, ' ')),
per AS (SELECT t, prefix, count(*) AS c FROM cont, range(1, 11) r(t) WHERE "count" > t GROUP BY t, prefix)
SELECT t::BIGINT AS threshold, count(*)::BIGINT AS prefixes, sum(c)::BIGINT AS continuations,
       sum(least(5, c))::BIGINT AS model_rows FROM per GROUP BY t
