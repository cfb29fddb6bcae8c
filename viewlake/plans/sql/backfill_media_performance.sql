-- Media figures as they stood at the start of each Monday.
WITH mondays AS (
    SELECT DATE '2025-06-09' + 7 * range::INT AS as_of FROM range(17)
), figures AS (
    SELECT as_of, media_id, snapshot_ts, play_count, play_rate, hours_watched,
           play_rate_class, hours_class
    FROM mondays JOIN {{classified_snapshots}} ON snapshot_ts < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, media_id ORDER BY snapshot_ts DESC) = 1
), curves AS (
    SELECT as_of, media_id, snapshot_ts AS curve_ts,
           list_sum(engagement_data)::BIGINT AS total_engagement_count,
           list_avg(engagement_data) AS avg_engagement_per_second
    FROM mondays JOIN engagement_snapshots ON snapshot_ts < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, media_id ORDER BY snapshot_ts DESC) = 1
)
SELECT * FROM figures LEFT JOIN curves USING (as_of, media_id)
