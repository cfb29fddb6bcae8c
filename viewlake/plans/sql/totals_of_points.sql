-- Length, totals and mean of the curves in a relation called points.
SELECT media_id, count(*) AS engagement_points,
       sum(engagement_count)::BIGINT AS total_engagement_count,
       sum(rewatch_count)::BIGINT AS total_rewatch_count,
       avg(engagement_count) AS avg_engagement_per_second
FROM points
GROUP BY media_id
