-- Scores from 1 to 5 by the share of visitors who do worse.
SELECT visitor_key, recency_days, frequency,
       CASE WHEN recency_days IS NOT NULL THEN 1 + 5 * (
           rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1) // count(recency_days) OVER ()
       END::INT AS recency_score,
       CASE WHEN frequency IS NOT NULL THEN 1 + 5 * (
           rank() OVER (ORDER BY frequency NULLS LAST) - 1) // count(frequency) OVER ()
       END::INT AS frequency_score
FROM {{fact_audience_insights}}
