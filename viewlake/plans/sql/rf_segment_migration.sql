-- Visitors by their segments on the first of September and of October.
WITH segments AS (
    SELECT as_of, visitor_key,
           CASE WHEN as_of - day <= 7 THEN 'Active'
                WHEN load_count + play_count >= 3 THEN 'Infrequent' ELSE 'Dormant' END AS segment
    FROM (VALUES (DATE '2025-09-01'), (DATE '2025-10-01')) dates (as_of)
    JOIN {{visitor_history}} ON batch_ts < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, visitor_key
        ORDER BY last_active_at DESC NULLS LAST, batch_id DESC, record_no DESC) = 1
), moves AS (
    SELECT coalesce(max(segment) FILTER (as_of = '2025-09-01'), 'New') AS from_segment,
           max(segment) FILTER (as_of = '2025-10-01') AS to_segment
    FROM segments GROUP BY visitor_key
)
SELECT *, count(*) AS visitors FROM moves GROUP BY ALL
