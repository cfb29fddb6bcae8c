-- The given and the landed files of all feeds; the later of two with one path replaces the other.
SELECT feed, file_path, landed_at, content
FROM (
    SELECT 'media' AS feed, * FROM main.media_files
    UNION ALL SELECT 'media_engagement', * FROM main.engagement_files
    UNION ALL SELECT 'visitors', * FROM main.visitor_files
    UNION ALL BY NAME SELECT * FROM {{landed_files}}
)
QUALIFY row_number() OVER (
    PARTITION BY feed, file_path ORDER BY account_id NULLS LAST, landed_at DESC) = 1
