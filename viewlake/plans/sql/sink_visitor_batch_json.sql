-- The visitor records that land, by file. Of two batches with one name, the later stays.
SELECT format('account-{}/{}', account_id, file_path) AS file_path, record_no::BIGINT AS record_no,
       visitor_key, created_at
FROM {{ingest_visitors}} landed
QUALIFY run_at = max(run_at) OVER (PARTITION BY account_id, landed.file_path)
