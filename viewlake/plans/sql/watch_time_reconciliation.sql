-- Each curve's hours against those of the latest statistics at its time.
SELECT curves.media_id, curves.snapshot_ts AS curve_ts,
       list_sum(engagement_data) / 3600 AS curve_hours, figures.snapshot_ts AS stats_ts,
       hours_watched, date_sub('second', stats_ts, curve_ts) AS lag_seconds,
       CASE WHEN hours_watched > 0 THEN curve_hours / hours_watched END AS hours_ratio
FROM (SELECT DISTINCT * FROM engagement_snapshots) curves
ASOF LEFT JOIN media_snapshots figures
    ON curves.media_id = figures.media_id AND curves.snapshot_ts >= figures.snapshot_ts
