WITH toks AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*)::BIGINT AS "count" FROM toks GROUP BY word
