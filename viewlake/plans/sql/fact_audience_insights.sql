-- Each visitor with recency, frequency and segment.
SELECT *,
       (DATE '2025-10-01' - timezone('UTC', last_active_at)::DATE)::INT AS recency_days,
       load_count + play_count AS frequency,
       CASE WHEN frequency >= 5 THEN 'Frequent' WHEN frequency >= 2 THEN 'Occasional'
            ELSE 'Rare' END AS visitor_segment
FROM {{dedup_visitors}}
