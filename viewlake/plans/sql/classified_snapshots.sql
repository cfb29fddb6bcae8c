-- Every distinct statistics snapshot with its three classes.
SELECT DISTINCT *,
       CASE WHEN play_rate >= 0.2 THEN 'High' WHEN play_rate >= 0.1 THEN 'Medium'
            ELSE 'Low' END AS play_rate_class,
       CASE WHEN hours_watched >= 500 THEN 'High' WHEN hours_watched >= 100 THEN 'Medium'
            ELSE 'Low' END AS hours_class,
       CASE WHEN play_count > 1000 AND play_rate > 0.2 THEN 'High Engagement'
            WHEN play_count BETWEEN 500 AND 1000 THEN 'Medium Engagement'
            ELSE 'Low Engagement' END AS engagement_class
FROM media_snapshots
