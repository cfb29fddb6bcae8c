-- Size, first key and greatest creation time of each landed batch.
SELECT account_id, run_at, count(*) AS batch_size,
       first(visitor_key ORDER BY record_no) AS first_visitor_key,
       max(created_at) AS last_created_at
FROM {{ingest_visitors}}
GROUP BY ALL
