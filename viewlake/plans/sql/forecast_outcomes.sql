-- The plays that each media gained in the weeks before and after the forecast's cutoff.
WITH plays AS (
    SELECT media_id,
           arg_max(play_count, snapshot_ts) FILTER (snapshot_ts < '2025-09-17') AS week_before,
           arg_max(play_count, snapshot_ts) FILTER (snapshot_ts < '2025-09-24') AS at_cutoff,
           arg_max(play_count, snapshot_ts) FILTER (snapshot_ts < '2025-10-01') AS week_after
    FROM media_snapshots
    GROUP BY media_id
)
SELECT media_id, greatest(at_cutoff - coalesce(week_before, 0), 0) AS last_week_plays,
       greatest(week_after - at_cutoff, 0) AS actual_plays
FROM plays
WHERE at_cutoff IS NOT NULL
