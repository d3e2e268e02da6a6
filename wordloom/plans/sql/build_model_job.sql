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
    FROM cont QUALIFY rank <= 5)
SELECT * FROM lm
