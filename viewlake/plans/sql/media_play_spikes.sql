-- Days with over three times the median gain of the 28 days before.
WITH closing AS (
    SELECT media_id, snapshot_ts::DATE AS day, arg_max(play_count, snapshot_ts) AS plays
    FROM media_snapshots WHERE play_count IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT today.media_id, today.day, today.plays - eve.plays AS plays_gained
    FROM closing today JOIN closing eve ON today.media_id = eve.media_id AND today.day = eve.day + 1
)
SELECT gains.*, count(*)::INT AS baseline_days, median(earlier.plays_gained) AS median_gain
FROM gains JOIN gains earlier
    ON earlier.media_id = gains.media_id AND gains.day - earlier.day BETWEEN 1 AND 28
GROUP BY ALL
HAVING baseline_days >= 7 AND gains.plays_gained >= 20 AND gains.plays_gained > 3 * median_gain
