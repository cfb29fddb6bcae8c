-- The share of each week's new visitors that is active in each later week.
WITH cohorts AS (
    SELECT visitor_key, date_trunc('week', first_day)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM {{first_days}}
)
SELECT cohort_week, ((date_trunc('week', day)::DATE - cohort_week) // 7)::INT AS week_offset,
       min(cohort_size) AS cohort_size, count(DISTINCT visitor_key) AS active_visitors,
       active_visitors / min(cohort_size) AS retention
FROM cohorts JOIN {{visitor_history}} USING (visitor_key)
WHERE week_offset >= 0
GROUP BY cohort_week, week_offset
