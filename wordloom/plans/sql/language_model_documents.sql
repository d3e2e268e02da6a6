WITH lines AS (
    SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents WHERE text IS NOT NULL),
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
    FROM cont QUALIFY rank <= 5)
SELECT * FROM lm
