-- The visitors known at the cutoff, and whether they came back within four weeks.
SELECT visitor_key, max(batch_ts) FILTER (batch_ts < '2025-09-03') AS last_seen,
       bool_or(batch_ts >= '2025-09-03' AND batch_ts < '2025-10-01') AS returned
FROM visitor_records
WHERE visitor_key IS NOT NULL
GROUP BY visitor_key
HAVING last_seen IS NOT NULL
