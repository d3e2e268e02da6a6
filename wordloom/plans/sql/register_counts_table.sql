SELECT record_id, split_part(record, chr(9), 1) AS phrase,
       CASE WHEN regexp_matches(split_part(record, chr(9), 2), '^[+-]?[0-9]+\z') AND contains(record, chr(9))
            THEN TRY_CAST(split_part(record, chr(9), 2) AS BIGINT) END AS "count" FROM count_records
