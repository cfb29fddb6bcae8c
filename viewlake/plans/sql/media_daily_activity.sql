-- Differences between the closing snapshots of each media's days.
WITH closing AS (
    SELECT *, snapshot_ts::DATE AS day FROM media_snapshots
    QUALIFY row_number() OVER (PARTITION BY media_id, day ORDER BY snapshot_ts DESC) = 1
)
SELECT media_id, day, (day - lag(day) OVER by_day)::INT AS days_covered,
       load_count - lag(load_count) OVER by_day AS loads_gained,
       play_count - lag(play_count) OVER by_day AS plays_gained,
       hours_watched - lag(hours_watched) OVER by_day AS hours_gained
FROM closing
WINDOW by_day AS (PARTITION BY media_id ORDER BY day)
