WITH valid AS (
    SELECT record_id, shard, split_part(record, chr(9), 1) AS phrase,
           TRY_CAST(split_part(record, chr(9), 2) AS BIGINT) AS "count"
    FROM count_records
    WHERE regexp_matches(record, '^([^ \t]+( [^ \t]+)*)?\t-?[0-9]+\z')
      AND TRY_CAST(split_part(record, chr(9), 2) AS BIGINT) IS NOT NULL),
rec AS (SELECT phrase, sum("count")::BIGINT AS "count" FROM valid GROUP BY phrase),
cont AS (
    SELECT regexp_extract(phrase, '^(.*) ([^ ]+)$', 1) AS prefix,
           regexp_extract(phrase, '[^ ]+$') AS word, "count"
    FROM rec WHERE "count" > 2 AND contains(phrase, ' ')),
lm AS (
    SELECT prefix, word, "count",
           "count"::DOUBLE / sum("count") OVER (PARTITION BY prefix)::DOUBLE AS probability,
           row_number() OVER (PARTITION BY prefix ORDER BY "count" DESC, word)::BIGINT AS rank
    FROM cont QUALIFY rank <= 5),
old AS (
    SELECT row_key AS prefix,
           CASE WHEN starts_with("column", 'prob:') THEN substr("column", 6) ELSE "column" END AS word,
           arg_max(value, ts)::DOUBLE AS probability, max(ts) AS updated_at, count(*)::BIGINT AS versions
    FROM model_cells GROUP BY row_key, "column"),
req AS (SELECT * FROM lookup_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
keyed AS (
    SELECT *, translate(trim(term, ' ' || chr(9) || chr(10) || chr(13) || chr(11)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM req),
merged AS (
    SELECT prefix, word, probability FROM lm UNION ALL
    SELECT prefix, word, probability FROM old o
    WHERE NOT EXISTS (SELECT 1 FROM lm WHERE lm.prefix = o.prefix AND lm.word = o.word))
SELECT t.key AS term, m.word AS label, m.probability,
       row_number() OVER (PARTITION BY t.key ORDER BY m.probability DESC, m.word)::BIGINT AS rank
       FROM (SELECT DISTINCT key FROM keyed WHERE term IS NOT NULL AND key <> '') t JOIN merged m ON m.prefix = t.key
