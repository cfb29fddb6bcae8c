-- The three greatest losses from one second to the next in each video.
WITH steps AS (
    SELECT *, lag(engagement_count) OVER (PARTITION BY media_id ORDER BY engagement_idx) AS earlier
    FROM {{explode_engagement}}
)
SELECT media_id,
       row_number() OVER (
           PARTITION BY media_id ORDER BY engagement_count - earlier, engagement_idx)::INT AS rank,
       engagement_idx, earlier - engagement_count AS views_lost,
       views_lost / nullif(earlier, 0) AS share_lost
FROM steps
WHERE earlier > engagement_count
QUALIFY rank <= 3
