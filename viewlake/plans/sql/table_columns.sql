-- The columns of the five tables, in order.
WITH parts AS (
    SELECT 'load_count play_count play_rate hours_watched engagement visitors' AS statistics,
           'visitor_key created_at last_active_at last_event_key load_count play_count '
           || 'identifying_event_key name email org_name org_title browser browser_version '
           || 'platform mobile ingested_at' AS visitor
)
SELECT table_name, string_split(names, ' ') AS column_names
FROM parts, LATERAL (VALUES
    ('fact_media', statistics || ' media_id snapshot_ts'),
    ('fact_media_engagement',
     'media_id snapshot_ts engagement_idx engagement_count rewatch_count engagement'),
    ('fact_visitors', visitor),
    ('fact_media_performance',
     'media_id ' || statistics || ' snapshot_ts engagement_points total_engagement_count '
     || 'total_rewatch_count avg_engagement_per_second play_rate_class hours_class'),
    ('fact_audience_insights', visitor || ' recency_days frequency visitor_segment')
) AS listed (table_name, names)
