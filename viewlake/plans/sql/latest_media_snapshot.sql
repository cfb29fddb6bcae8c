-- Each media's latest statistics.
SELECT DISTINCT ON (media_id) * FROM media_snapshots ORDER BY media_id, snapshot_ts DESC
