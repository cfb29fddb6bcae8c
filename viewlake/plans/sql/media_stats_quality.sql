-- Each statistics snapshot with each rule that it breaks.
WITH checked AS (
    SELECT media_id, snapshot_ts,
           (load_count + play_count + play_rate + hours_watched + engagement + visitors) IS NULL
               AS missing_value,
           least(load_count, play_count, play_rate, hours_watched, engagement, visitors) < 0
               AS negative_value,
           greatest(play_rate, engagement) > 1 AS ratio_above_one,
           play_count > load_count AS plays_above_loads,
           load_count < lag(load_count) OVER in_order OR play_count < lag(play_count) OVER in_order
               OR visitors < lag(visitors) OVER in_order AS counter_fell
    FROM (SELECT DISTINCT * FROM media_snapshots)
    WINDOW in_order AS (PARTITION BY media_id ORDER BY snapshot_ts)
)
SELECT media_id, snapshot_ts, rule
FROM checked UNPIVOT (broken FOR rule IN (
    missing_value, negative_value, ratio_above_one, plays_above_loads, counter_fell))
WHERE broken
