-- Each visitor's recency, frequency and both segments.
SELECT visitor_key, last_active_at, recency_days, frequency, visitor_segment,
       CASE WHEN recency_days <= 7 THEN 'Active' WHEN frequency >= 3 THEN 'Infrequent'
            ELSE 'Dormant' END AS rf_segment
FROM {{fact_audience_insights}}
