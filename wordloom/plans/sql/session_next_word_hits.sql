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
seq AS (
    SELECT session_id, request_id, key AS clean,
           lead(key) OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS next_clean
    FROM keyed WHERE term IS NOT NULL),
steps AS (
    SELECT session_id, request_id, clean, substr(next_clean, len(clean) + 2) AS next_word FROM seq
    WHERE starts_with(next_clean, clean || ' ') AND len(next_clean) > len(clean) + 1
      AND NOT contains(substr(next_clean, len(clean) + 2), ' ')),
ranked AS (SELECT prefix, word, row_number() OVER (PARTITION BY prefix ORDER BY probability DESC, word)::BIGINT AS r FROM lm)
SELECT s.session_id, s.request_id, s.next_word, ranked.r AS rank
       FROM steps s LEFT JOIN ranked ON ranked.prefix = s.clean AND ranked.word = s.next_word
