-- Stretches of seconds with a rewatch for every ten views.
WITH marked AS (
    SELECT *,
           coalesce(engagement_count > 0 AND 10 * rewatch_count >= engagement_count, false) AS hot
    FROM {{explode_engagement}}
), stretches AS (
    SELECT *, count(*) FILTER (NOT hot) OVER (PARTITION BY media_id ORDER BY engagement_idx) AS cold
    FROM marked
)
SELECT media_id, min(engagement_idx) AS start_idx, max(engagement_idx) AS end_idx,
       sum(engagement_count)::BIGINT AS views, sum(rewatch_count)::BIGINT AS rewatches,
       rewatches / views AS rewatch_share
FROM stretches
WHERE hot
GROUP BY media_id, cold
