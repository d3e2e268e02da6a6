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
cells AS (
    SELECT coalesce(lm.prefix, old.prefix) AS prefix, lm.probability AS new_p, old.probability AS old_p,
           lm.prefix IS NOT NULL AS in_new, old.prefix IS NOT NULL AS in_old
    FROM lm FULL OUTER JOIN old ON lm.prefix = old.prefix AND lm.word = old.word)
SELECT (len(prefix) - len(replace(prefix, ' ', '')) + 1)::BIGINT AS prefix_words,
       count(*) FILTER (WHERE in_new AND NOT in_old)::BIGINT AS inserted,
       count(*) FILTER (WHERE in_new AND in_old)::BIGINT AS replaced,
       count(*) FILTER (WHERE in_new AND in_old AND new_p IS DISTINCT FROM old_p)::BIGINT AS changed,
       count(*) FILTER (WHERE in_old AND NOT in_new)::BIGINT AS kept_old,
       count(*)::BIGINT AS merged_cells
       FROM cells GROUP BY 1
