-- Distinct activities and visitors per hour.
WITH activities AS (
    SELECT visitor_key, last_active_at, timezone('America/Los_Angeles', min(batch_ts)) AS landed_at
    FROM {{visitor_history}}
    WHERE visitor_key IS NOT NULL AND last_active_at IS NOT NULL
    GROUP BY ALL
)
SELECT to_timestamp(floor(epoch(last_active_at) / 3600) * 3600) AS hour_start,
       count(*) AS activities, count(DISTINCT visitor_key) AS visitors,
       count(*) FILTER (epoch(landed_at) - epoch(last_active_at) > 86400) AS late_activities
FROM activities
GROUP BY ALL
