-- The first and last five rows of the long curve table.
WITH points AS {{explode_engagement}}, ends AS (
    (SELECT 'head' AS side, * FROM points ORDER BY media_id, engagement_idx LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM points ORDER BY media_id DESC, engagement_idx DESC LIMIT 5)
)
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY media_id, engagement_idx)::INT AS position,
       media_id, engagement_idx, engagement_count, rewatch_count
FROM ends
