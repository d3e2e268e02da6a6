WITH valid AS (
    SELECT record_id, shard, split_part(record, chr(9), 1) AS phrase,
           TRY_CAST(split_part(record, chr(9), 2) AS BIGINT) AS "count"
    FROM count_records
    WHERE regexp_matches(record, '^([^ \t]+( [^ \t]+)*)?\t-?[0-9]+\z')
      AND TRY_CAST(split_part(record, chr(9), 2) AS BIGINT) IS NOT NULL),
rec AS (SELECT phrase, sum("count")::BIGINT AS "count" FROM valid GROUP BY phrase),
req AS (SELECT * FROM lookup_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
keyed AS (
    SELECT *, translate(trim(term, ' ' || chr(9) || chr(10) || chr(13) || chr(11)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM req),
terms AS (SELECT DISTINCT key AS term FROM keyed WHERE term IS NOT NULL AND key <> ''),
known AS (SELECT regexp_extract(phrase, '^(.*) ([^ ]+)$', 1) AS prefix, sum("count")::BIGINT AS weight
          FROM rec WHERE "count" > 2 AND contains(phrase, ' ') GROUP BY 1),
unknown AS (SELECT term FROM terms ANTI JOIN known ON starts_with(prefix, term)),
near AS (SELECT term, prefix, weight, levenshtein(term, prefix) AS distance
         FROM unknown JOIN known ON abs(length(term) - length(prefix)) <= 2)
SELECT term, prefix AS correction, distance::BIGINT AS distance, weight FROM near WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY term ORDER BY distance, weight DESC, prefix) = 1
