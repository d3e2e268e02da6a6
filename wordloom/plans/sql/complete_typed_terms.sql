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
terms AS (SELECT DISTINCT key AS term FROM keyed WHERE term IS NOT NULL AND key <> '')
SELECT term, phrase, "count", row_number() OVER (PARTITION BY term ORDER BY "count" DESC, phrase)::BIGINT AS rank
FROM terms JOIN rec ON starts_with(phrase, term)
    AND length(phrase) - length(replace(phrase, ' ', '')) = length(term) - length(replace(term, ' ', ''))
WHERE "count" > 2 QUALIFY rank <= 5
