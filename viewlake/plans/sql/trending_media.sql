-- Each account's ten media whose weekly plays grew most.
WITH plays AS (
    SELECT media_id,
           coalesce(arg_max(play_count, snapshot_ts) FILTER (snapshot_ts < '2025-10-01'), 0) AS p0,
           coalesce(arg_max(play_count, snapshot_ts) FILTER (snapshot_ts < '2025-09-24'), 0) AS p1,
           coalesce(arg_max(play_count, snapshot_ts) FILTER (snapshot_ts < '2025-09-17'), 0) AS p2
    FROM media_snapshots WHERE play_count IS NOT NULL GROUP BY media_id
), weeks AS (
    SELECT media_id, p0 - p1 AS week_plays, p1 - p2 AS previous_week_plays,
           week_plays - previous_week_plays AS growth
    FROM plays
)
SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY growth DESC, media_id)::INT AS rank,
       weeks.*
FROM weeks JOIN tracked_media USING (media_id)
WHERE week_plays > 0 AND growth > 0
QUALIFY rank <= 10
