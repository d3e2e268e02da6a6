WITH lines AS (
    SELECT unnest(regexp_split_to_array(html, '\r\n|\r|\n')) AS line FROM pages WHERE html IS NOT NULL),
toks AS (
    SELECT regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]+', ' ', 'g')), '[a-z]+') AS w FROM lines),
pos AS (SELECT w, unnest(range(1, len(w) + 1)) AS i FROM toks),
ngram AS (
    SELECT array_to_string(w[i:i + k - 1], ' ') AS phrase, count(*)::BIGINT AS "count"
    FROM pos, range(1, 6) r(k) WHERE i + k - 1 <= len(w) GROUP BY 1)
SELECT phrase, "count" FROM ngram
