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
req AS (SELECT * FROM lookup_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
keyed AS (
    SELECT *, translate(trim(term, ' ' || chr(9) || chr(10) || chr(13) || chr(11)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM req),
old AS (SELECT row_key AS prefix, regexp_replace("column", '^prob:', '') AS word, value::DOUBLE AS probability
        FROM model_cells QUALIFY row_number() OVER (PARTITION BY row_key, "column" ORDER BY ts DESC) = 1),
terms AS (SELECT key AS prefix, count(*)::BIGINT AS requests FROM keyed WHERE term IS NOT NULL GROUP BY key),
changes AS (
    SELECT prefix, count(*) FILTER (old.word = lm.word)::BIGINT AS kept, count(*) FILTER (lm.word IS NULL)::BIGINT AS dropped,
           count(*) FILTER (old.word IS NULL)::BIGINT AS added,
           (array_agg(old.word ORDER BY old.probability DESC NULLS LAST, old.word NULLS LAST))[1] AS old_first,
           (array_agg(lm.word ORDER BY lm.probability DESC NULLS LAST, lm.word NULLS LAST))[1] AS new_first
    FROM old FULL JOIN lm USING (prefix, word) GROUP BY prefix)
SELECT prefix AS term, requests, kept, dropped, added, old_first IS DISTINCT FROM new_first AS first_changed
FROM changes JOIN terms USING (prefix)
