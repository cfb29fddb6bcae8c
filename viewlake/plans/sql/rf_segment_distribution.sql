-- Visitors per recency and frequency segment.
SELECT rf_segment, count(*) AS count FROM {{stream_audience_insights}} GROUP BY rf_segment
