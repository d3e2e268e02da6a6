WITH corpus_rows AS (
    SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
split_rows AS (
    SELECT loaded_at, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM corpus_rows WHERE text IS NOT NULL),
lines AS (SELECT loaded_at, unnest(parts) AS line FROM split_rows),
toks AS (
    SELECT loaded_at, regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]+', ' ', 'g')), '[a-z]+') AS w FROM lines),
pos AS (SELECT loaded_at, w, unnest(range(1, len(w) + 1)) AS i FROM toks),
occ AS (
    SELECT loaded_at, array_to_string(w[i:i + k - 1], ' ') AS phrase
    FROM pos, range(1, 6) r(k) WHERE i + k - 1 <= len(w)),
om AS (SELECT date_trunc('month', loaded_at)::DATE AS month, phrase FROM occ),
per_month AS (SELECT month, count(*)::BIGINT AS occurrences FROM om GROUP BY month),
firsts AS (SELECT month, count(*)::BIGINT AS new_phrases FROM (SELECT phrase, min(month) AS month FROM om GROUP BY phrase) GROUP BY month)
SELECT p.month, p.occurrences, coalesce(f.new_phrases, 0)::BIGINT AS new_phrases,
       sum(coalesce(f.new_phrases, 0)) OVER (ORDER BY p.month ROWS UNBOUNDED PRECEDING)::BIGINT AS distinct_to_date
       FROM per_month p LEFT JOIN firsts f USING (month)
