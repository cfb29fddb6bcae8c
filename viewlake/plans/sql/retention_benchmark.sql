-- Mean and median retention per length band and tenth.
WITH videos AS (
    SELECT media_id, len(engagement_data) AS n, engagement_data[1] AS start_views
    FROM {{latest_engagement_snapshot}}
    WHERE n >= 10 AND start_views > 0
), tenths AS (
    SELECT media_id, n, (10 * engagement_idx // n)::INT AS tenth,
           avg(engagement_count) / min(start_views) AS retention
    FROM videos JOIN {{explode_engagement}} USING (media_id)
    WHERE engagement_count IS NOT NULL
    GROUP BY ALL
)
SELECT CASE WHEN n < 60 THEN 'short' WHEN n < 600 THEN 'medium' ELSE 'long' END AS length_band,
       tenth, count(*) AS media, avg(retention) AS mean_retention,
       median(retention) AS median_retention
FROM tenths
GROUP BY ALL
