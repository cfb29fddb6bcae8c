-- The batch of each run when the visitor feed is ingested on its own.
WITH runs AS (SELECT DISTINCT account_id, run_at FROM visitor_pages)
SELECT * FROM {{batches_of_runs}}
