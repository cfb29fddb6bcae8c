-- September's latest curve minus the latest one before September.
WITH closing AS (
    SELECT *, snapshot_ts >= '2025-09-01' AS inside
    FROM engagement_snapshots
    WHERE snapshot_ts < '2025-10-01'
    QUALIFY row_number() OVER (PARTITION BY media_id, inside ORDER BY snapshot_ts DESC) = 1
), pairs AS (
    SELECT media_id, opening, ending, generate_subscripts(ending.engagement_data, 1) AS n
    FROM closing opening JOIN closing ending USING (media_id)
    WHERE ending.inside AND NOT opening.inside
      AND len(opening.engagement_data) = len(ending.engagement_data)
)
SELECT media_id, (n - 1)::INT AS engagement_idx,
       opening.snapshot_ts AS start_ts, ending.snapshot_ts AS end_ts,
       ending.engagement_data[n] - opening.engagement_data[n] AS views_gained,
       ending.rewatch_data[n] - opening.rewatch_data[n] AS rewatches_gained
FROM pairs
