-- Each key of each table after a full rebuild from the given and the landed files.
WITH lake AS MATERIALIZED {{files_after_ingestion}},
     media_files AS (SELECT * EXCLUDE (feed) FROM lake WHERE feed = 'media'),
     engagement_files AS (SELECT * EXCLUDE (feed) FROM lake WHERE feed = 'media_engagement'),
     visitor_files AS (SELECT * EXCLUDE (feed) FROM lake WHERE feed = 'visitors'),
     clock AS (SELECT DATE '2025-11-05')
SELECT table_name, row_key, count(*) AS row_count, snapshot_ts, last_active_at, load_count,
       play_count,
       sum(coalesce(total_engagement_count, engagement_count))::BIGINT AS total_engagement_count,
       sum(coalesce(total_rewatch_count, rewatch_count))::BIGINT AS total_rewatch_count,
       play_rate_class, hours_class, recency_days, frequency, visitor_segment
FROM {{tables_from_files}}
GROUP BY ALL
