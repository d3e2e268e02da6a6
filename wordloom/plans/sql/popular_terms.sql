WITH req AS (SELECT * FROM lookup_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
keyed AS (
    SELECT *, translate(trim(term, ' ' || chr(9) || chr(10) || chr(13) || chr(11)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM req)
SELECT row_number() OVER (ORDER BY requests DESC, term)::BIGINT AS rank, term, requests, sessions FROM (
       SELECT key AS term, count(*)::BIGINT AS requests, count(DISTINCT session_id)::BIGINT AS sessions
       FROM keyed WHERE term IS NOT NULL AND key <> '' GROUP BY key) ORDER BY requests DESC, term LIMIT 100
