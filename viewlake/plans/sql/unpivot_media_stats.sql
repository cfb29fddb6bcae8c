-- Each statistics snapshot as six rows.
SELECT media_id, snapshot_ts,
       unnest(['load_count', 'play_count', 'play_rate', 'hours_watched', 'engagement', 'visitors'])
           AS metric,
       unnest([load_count, play_count, play_rate, hours_watched, engagement, visitors]) AS value
FROM media_snapshots
