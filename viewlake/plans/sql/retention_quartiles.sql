-- Retention after each quarter of each video that starts with viewers.
SELECT media_id, len(curve)::INT AS seconds, curve[1] AS start_views,
       curve[1 + (seconds - 1) // 4] / start_views AS retention_25,
       curve[1 + (seconds - 1) // 2] / start_views AS retention_50,
       curve[1 + (seconds - 1) * 3 // 4] / start_views AS retention_75,
       curve[seconds] / start_views AS retention_100,
       list_position([2 * views < curve[1] FOR views IN curve], true) - 1 AS half_lost_at
FROM (SELECT media_id, engagement_data AS curve FROM {{latest_engagement_snapshot}})
WHERE curve[1] > 0
