WITH lm_lines AS (
    SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents WHERE text IS NOT NULL),
lm_toks AS (
    SELECT regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]+', ' ', 'g')), '[a-z]+') AS w FROM lm_lines),
lm_pos AS (SELECT w, unnest(range(1, len(w) + 1)) AS i FROM lm_toks),
lm_ngram AS (
    SELECT array_to_string(w[i:i + k - 1], ' ') AS phrase, count(*)::BIGINT AS "count"
    FROM lm_pos, range(1, 6) r(k) WHERE i + k - 1 <= len(w) GROUP BY 1),
lm_cont AS (
    SELECT regexp_extract(phrase, '^(.*) ([^ ]+)$', 1) AS prefix,
           regexp_extract(phrase, '[^ ]+$') AS word, "count"
    FROM lm_ngram WHERE "count" > 2 AND contains(phrase, ' ')),
lm AS (
    SELECT prefix, word, "count",
           "count"::DOUBLE / sum("count") OVER (PARTITION BY prefix)::DOUBLE AS probability,
           row_number() OVER (PARTITION BY prefix ORDER BY "count" DESC, word)::BIGINT AS rank
    FROM lm_cont QUALIFY rank <= 5),
items AS (
    SELECT item_id, regexp_extract_all(lower(regexp_replace(text, '[^a-zA-Z]+', ' ', 'g')), '[a-z]+') AS w FROM benchmark),
terms AS (SELECT item_id, w[1] || ' ' || w[2] AS term FROM items WHERE len(w) >= 2)
SELECT t.item_id, t.term, lm.word AS label, lm.probability,
       row_number() OVER (PARTITION BY t.item_id ORDER BY lm.probability DESC, lm.word)::BIGINT AS rank
       FROM terms t JOIN lm ON lm.prefix = t.term
