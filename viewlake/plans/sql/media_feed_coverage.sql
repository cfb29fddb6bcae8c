-- When each feed last had each media, and what the media lacks.
SELECT media_id, account_id, last_stats_ts, last_curve_ts,
       (DATE '2025-10-01' - last_stats_ts::DATE)::INT AS quiet_days,
       CASE WHEN account_id IS NULL THEN 'untracked'
            WHEN last_stats_ts IS NULL AND last_curve_ts IS NULL THEN 'no_data'
            WHEN last_stats_ts IS NULL THEN 'no_stats'
            WHEN last_curve_ts IS NULL THEN 'no_curve'
            ELSE 'complete' END AS status
FROM tracked_media
FULL JOIN (SELECT media_id, max(snapshot_ts) AS last_stats_ts FROM media_snapshots GROUP BY 1)
    USING (media_id)
FULL JOIN (SELECT media_id, max(snapshot_ts) AS last_curve_ts FROM engagement_snapshots GROUP BY 1)
    USING (media_id)
