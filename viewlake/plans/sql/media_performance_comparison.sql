-- Plays, watch time, play rate and watch time per play of each media.
SELECT media_id, coalesce(play_count, 0) AS total_plays,
       coalesce(hours_watched, 0) AS total_watch_time, play_rate AS avg_play_rate,
       total_watch_time / nullif(total_plays, 0) AS avg_watch_time_per_play
FROM {{latest_media_snapshot}}
