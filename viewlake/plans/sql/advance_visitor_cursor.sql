-- Every account's cursor after all runs.
WITH entries AS (
    SELECT account_id, 2 AS weight, first_visitor_key AS latest_visitor_key, run_at AS snapshot_ts,
           batch_size AS last_batch_size, last_created_at
    FROM {{visitor_batch_stats}}
    UNION ALL BY NAME SELECT *, 1 AS weight FROM visitor_cursors
    UNION ALL BY NAME SELECT account_id, 0 AS weight FROM visitor_pages
)
SELECT account_id, count(last_batch_size) OVER (PARTITION BY account_id) AS batches,
       latest_visitor_key, snapshot_ts, last_batch_size, last_created_at
FROM entries
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY weight DESC, snapshot_ts DESC) = 1
