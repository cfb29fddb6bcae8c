-- Files read and rejected, rows written and distinct keys of each silver table.
WITH written (feed, table_name, rows_written, distinct_keys) AS (
    SELECT 'media', 'fact_media', count(*), count(DISTINCT media_id) FROM {{fact_media}}
    UNION ALL
    SELECT 'media_engagement', 'fact_media_engagement', count(*), count(DISTINCT media_id)
    FROM {{fact_media_engagement}}
    UNION ALL
    SELECT 'visitors', 'fact_visitors', count(*), count(DISTINCT visitor_key) FROM {{fact_visitors}}
)
SELECT table_name, count(file_path) AS files_read, count(reason) AS files_rejected,
       rows_written, distinct_keys
FROM written LEFT JOIN {{bronze_files}} USING (feed)
GROUP BY ALL
