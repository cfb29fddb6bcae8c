-- The least-squares line through the logarithms of each curve.
SELECT media_id, count(*) AS points,
       -regr_slope(ln(engagement_count), engagement_idx) AS decay_per_second,
       exp(regr_intercept(ln(engagement_count), engagement_idx)) AS fitted_start,
       corr(ln(engagement_count), engagement_idx) ** 2 AS r_squared
FROM {{explode_engagement}}
WHERE engagement_count > 0
GROUP BY media_id
HAVING count(*) >= 3 AND count(DISTINCT engagement_count) > 1
