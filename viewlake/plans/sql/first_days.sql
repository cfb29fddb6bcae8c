-- The UTC day of each visitor's earliest creation time.
SELECT visitor_key, timezone('UTC', min(created_at))::DATE AS first_day
FROM {{visitor_history}} WHERE visitor_key IS NOT NULL GROUP BY visitor_key
