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
    FROM pos, range(1, 3) r(k) WHERE i + k - 1 <= len(w) GROUP BY 1),
sums AS (
    SELECT sum("count") FILTER (phrase NOT LIKE '% %') AS words, sum("count") FILTER (phrase LIKE '% %') AS pairs FROM ngram)
SELECT p.phrase, p."count", a."count" AS first_count, b."count" AS second_count,
       log2((p."count" / pairs) / ((a."count" / words) * (b."count" / words))) AS pmi
FROM ngram p JOIN ngram a ON a.phrase = split_part(p.phrase, ' ', 1) JOIN ngram b ON b.phrase = split_part(p.phrase, ' ', 2), sums
WHERE p.phrase LIKE '% %' AND p."count" > 2
