-- What each store loses and keeps when everyone who refuses tracking is erased.
WITH listed AS (
    SELECT DISTINCT record ->> 'visitor_key' AS visitor_key, true AS goes
    FROM {{visitor_file_records}} WHERE (record -> '$.consent.tracking')::VARCHAR = 'false'
), entries AS (
    SELECT 'visitor_files' AS name, file_path AS path, visitor_key, play_count
    FROM {{scan_visitors_json}}
    UNION ALL
    SELECT 'visitor_records', NULL, visitor_key, play_count
    FROM (SELECT DISTINCT * FROM visitor_records)
    UNION ALL
    SELECT unnest(['fact_visitors', 'fact_audience_insights']), NULL, visitor_key, play_count
    FROM {{merge_fact_visitors}}
), stores AS (
    SELECT 'visitor_files' AS store, file_path, reason IS NULL AS readable
    FROM {{bronze_files}} WHERE feed = 'visitors'
    UNION ALL
    SELECT unnest(['visitor_records', 'fact_visitors', 'fact_audience_insights']), NULL, true
)
SELECT store, file_path, if(readable, count(goes), NULL) AS erased,
       if(readable, count(name) - count(goes), NULL) AS remaining,
       if(readable, coalesce(sum(play_count) FILTER (goes IS NULL), 0), NULL)::BIGINT AS plays
FROM stores
LEFT JOIN (entries LEFT JOIN listed USING (visitor_key))
    ON store = name AND file_path IS NOT DISTINCT FROM path
GROUP BY store, file_path, readable
