-- Each file's use to silver, and whether it is old enough to be archived.
WITH winners AS (
    SELECT 'media' AS feed, arg_max(file_path, (snapshot_ts, file_path)) AS file_path
    FROM {{scan_media_json}} GROUP BY media_id
    UNION ALL
    SELECT 'media_engagement', arg_max(file_path, (snapshot_ts, file_path))
    FROM {{scan_engagement_json}} GROUP BY media_id
    UNION ALL
    SELECT 'visitors', last(file_path ORDER BY last_active_at NULLS FIRST, landed_at, file_path)
    FROM {{scan_visitors_json}} GROUP BY visitor_key
)
SELECT feed, file_path, landed_at,
       CASE WHEN reason NOTNULL THEN 'rejected' WHEN served NOTNULL THEN 'current'
            ELSE 'superseded' END AS state,
       coalesce(served, 0) AS keys_served,
       served IS NULL AND landed_at < TIMESTAMPTZ '2025-10-09 00:00:00+00' AS archived,
       sha256(content) AS content_sha256
FROM {{bronze_files}}
LEFT JOIN (SELECT *, count(*) AS served FROM winners GROUP BY ALL) USING (feed, file_path)
