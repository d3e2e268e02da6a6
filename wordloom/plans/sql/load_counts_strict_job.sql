-- Every record typed: the text before the first TAB, and the integer between it and the next TAB or the end.
-- The cast fails the query on a malformed record.
SELECT split_part(record, chr(9), 1) AS phrase, CAST(split_part(record, chr(9), 2) AS BIGINT) AS count
FROM checked_records
