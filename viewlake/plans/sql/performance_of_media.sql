-- The gold media table, from relations called media and points.
SELECT media_id, load_count, play_count, play_rate, hours_watched, engagement, visitors,
       snapshot_ts, totals.* EXCLUDE (media_id),
       CASE WHEN play_rate >= 0.2 THEN 'High' WHEN play_rate >= 0.1 THEN 'Medium'
            ELSE 'Low' END AS play_rate_class,
       CASE WHEN hours_watched >= 500 THEN 'High' WHEN hours_watched >= 100 THEN 'Medium'
            ELSE 'Low' END AS hours_class
FROM media LEFT JOIN {{totals_of_points}} AS totals USING (media_id)
