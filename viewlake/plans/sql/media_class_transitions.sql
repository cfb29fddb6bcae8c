-- Snapshots whose class differs from that of the snapshot before.
SELECT media_id, snapshot_ts, class_name,
       lag(to_label) OVER (PARTITION BY media_id, class_name ORDER BY snapshot_ts) AS from_label,
       to_label
FROM {{classified_snapshots}}
UNPIVOT (to_label FOR class_name IN (play_rate_class, hours_class, engagement_class))
QUALIFY from_label <> to_label
