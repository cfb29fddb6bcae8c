-- Each media's latest curve.
SELECT DISTINCT ON (media_id) * FROM engagement_snapshots ORDER BY media_id, snapshot_ts DESC
