-- All five tables as one, from relations called media, points, visitors and clock.
SELECT coalesce(media_id, visitor_key) AS row_key, * EXCLUDE (media_id, visitor_key)
FROM (
    SELECT 'fact_media' AS table_name, * FROM media
    UNION ALL BY NAME SELECT 'fact_media_engagement' AS table_name, * FROM points
    UNION ALL BY NAME SELECT 'fact_visitors' AS table_name, * FROM visitors
    UNION ALL BY NAME SELECT 'fact_media_performance' AS table_name, * FROM {{performance_of_media}}
    UNION ALL BY NAME
    SELECT 'fact_audience_insights' AS table_name, *,
           ((FROM clock) - timezone('UTC', last_active_at)::DATE)::INT AS recency_days,
           load_count + play_count AS frequency,
           CASE WHEN frequency >= 5 THEN 'Frequent' WHEN frequency >= 2 THEN 'Occasional'
                ELSE 'Rare' END AS visitor_segment
    FROM visitors
)
