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
cont AS (
    SELECT regexp_extract(phrase, '^(.*) ([^ ]+)$', 1) AS prefix,
           regexp_extract(phrase, '[^ ]+$') AS word, "count"
    FROM ngram WHERE "count" > 2 AND contains(phrase, ' ')),
lm AS (
    SELECT prefix, word, "count",
           "count"::DOUBLE / sum("count") OVER (PARTITION BY prefix)::DOUBLE AS probability,
           row_number() OVER (PARTITION BY prefix ORDER BY "count" DESC, word)::BIGINT AS rank
    FROM cont QUALIFY rank <= 5),
req AS (SELECT * FROM lookup_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
keyed AS (
    SELECT *, translate(trim(term, ' ' || chr(9) || chr(10) || chr(13) || chr(11)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM req)
SELECT k.request_id, k.term, lm.word AS label, lm.probability,
       row_number() OVER (PARTITION BY k.request_id ORDER BY lm.probability DESC, lm.word)::BIGINT AS rank
       FROM keyed k JOIN lm ON lm.prefix = k.key
