WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
split_rows AS (
    SELECT written_at < TIMESTAMP '2026-06-01' AS early, regexp_split_to_array(text, '\r\n|\r|\n') AS parts
    FROM corpus_rows WHERE text IS NOT NULL),
lines AS (
    SELECT early, parts[i] AS line
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM split_rows)),
toks AS (
    SELECT early, regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]+', ' ', 'g')), '[a-z]+') AS w FROM lines),
pos AS (SELECT early, w, unnest(range(1, len(w) + 1)) AS i FROM toks),
runs AS (
    SELECT early, array_to_string(w[i:i + k - 2], ' ') AS prefix, k - 1 AS prefix_words, w[i + k - 1] AS word
    FROM pos, range(2, 6) r(k) WHERE i + k - 1 <= len(w)),
lm AS (
    SELECT prefix, word, row_number() OVER (PARTITION BY prefix ORDER BY count(*) DESC, word) AS rank
    FROM runs WHERE early GROUP BY prefix, word HAVING count(*) > 2 QUALIFY rank <= 5)
SELECT prefix_words::BIGINT AS prefix_words, count(*)::BIGINT AS cases,
       count(*) FILTER (prefix IN (SELECT prefix FROM lm))::BIGINT AS known,
       count(*) FILTER (rank = 1)::BIGINT AS top1, count(rank)::BIGINT AS top5, count(rank) / count(*) AS accuracy
FROM runs LEFT JOIN lm USING (prefix, word) WHERE NOT early GROUP BY prefix_words
