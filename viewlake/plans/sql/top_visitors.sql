-- The ten most frequent visitors.
SELECT visitor_key, frequency, recency_days
FROM {{fact_audience_insights}} ORDER BY frequency DESC NULLS LAST, visitor_key NULLS FIRST LIMIT 10
