-- Each JSON object among responses and saved state, with a digest of its paths and values.
WITH texts AS (
    SELECT body FROM media_responses UNION SELECT payload FROM ingest_state
), objects AS (
    SELECT CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body
    FROM texts
)
SELECT md5(body) AS spelling,
       md5(string_agg(
           fullkey || '=' || CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                  THEN (atom::DOUBLE + 0)::VARCHAR
                                  ELSE coalesce(atom::VARCHAR, type) END,
           ',' ORDER BY fullkey)) AS decoded
FROM objects, json_tree(body)
GROUP BY spelling
