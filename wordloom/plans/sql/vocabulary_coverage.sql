WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
split_rows AS (
    SELECT line_id, file_id, regexp_split_to_array(text, '\r\n|\r|\n') AS parts
    FROM corpus_rows WHERE text IS NOT NULL),
lines AS (
    SELECT line_id, file_id, i - 1 AS piece, parts[i] AS line
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM split_rows)),
toks AS (
    SELECT unnest(regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]+', ' ', 'g')), '[a-z]+')) AS word FROM lines),
wc AS (SELECT word, count(*)::BIGINT AS c FROM toks GROUP BY word),
ranked AS (SELECT c, row_number() OVER (ORDER BY c DESC, word) AS k,
                  sum(c) OVER (ORDER BY c DESC, word ROWS UNBOUNDED PRECEDING) AS covered,
                  sum(c) OVER () AS total, count(*) OVER () AS vocabulary FROM wc),
shares AS (SELECT * FROM (VALUES (0.9, 9, 10), (0.99, 99, 100), (0.999, 999, 1000)) s(share, num, den))
SELECT share::DOUBLE AS share, min(k)::BIGINT AS words, min(covered)::BIGINT AS covered, any_value(vocabulary)::BIGINT AS vocabulary
       FROM ranked, shares WHERE den * covered >= num * total GROUP BY share
