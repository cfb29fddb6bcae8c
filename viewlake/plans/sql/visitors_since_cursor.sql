-- The number of records before each run's cursor.
SELECT account_id, run_at, len(batch) AS new_records FROM {{visitor_batches}}
