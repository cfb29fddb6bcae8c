-- Each media's latest curve, one row per second.
SELECT media_id, snapshot_ts, (n - 1)::INT AS engagement_idx,
       engagement_data[n] AS engagement_count, rewatch_data[n] AS rewatch_count, engagement
FROM (SELECT *, generate_subscripts(engagement_data, 1) AS n FROM {{latest_engagement_snapshot}})
