WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
pats AS (
    SELECT pattern, min(pattern_id) AS pid FROM skip_patterns WHERE set_name = 'mixed' AND pattern <> '' GROUP BY pattern),
ordered AS (SELECT list(pattern ORDER BY pid) AS ps FROM pats),
cleaned AS (
    SELECT list_reduce(list_prepend(text, ps), lambda acc, p: regexp_replace(acc, p, '', 'g')) AS line
    FROM corpus_rows, ordered WHERE text IS NOT NULL),
toks AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM cleaned)
SELECT word, count(*)::BIGINT AS "count" FROM toks GROUP BY word
