-- Each media's current engagement class.
SELECT media_id, play_count, play_rate, hours_watched, engagement_class
FROM {{classified_snapshots}}
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY media_id)
