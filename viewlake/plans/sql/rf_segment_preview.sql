-- The first hundred visitors by key.
SELECT visitor_key, recency_days, frequency, rf_segment
FROM {{stream_audience_insights}} ORDER BY visitor_key NULLS FIRST LIMIT 100
