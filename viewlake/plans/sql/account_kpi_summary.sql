-- Totals per account and overall.
SELECT grouping(account_id) = 1 AS is_total, account_id, count(*) AS media,
       coalesce(sum(load_count), 0)::BIGINT AS loads, coalesce(sum(play_count), 0)::BIGINT AS plays,
       coalesce(sum(hours_watched), 0) AS hours,
       plays / nullif(loads, 0) AS plays_per_load, hours / nullif(plays, 0) AS hours_per_play
FROM {{latest_media_snapshot}} LEFT JOIN tracked_media USING (media_id)
GROUP BY ROLLUP (account_id)
