-- The curve snapshots that land.
SELECT media_id, run_at, account_id, file_path,
       try_cast((body -> 'engagement')::VARCHAR AS DOUBLE) AS engagement,
       CASE WHEN json_type(body, '$.engagement_data') = 'ARRAY'
            THEN json_array_length(body, '$.engagement_data')::INT END AS points
FROM {{landed_snapshots}}
WHERE feed = 'media_engagement'
