-- The visitor records that land.
WITH batches AS {{visitor_batches}}
SELECT account_id, run_at, record_no, record ->> 'visitor_key' AS visitor_key,
       record ->> 'created_at' AS created_at, file_path
FROM {{records_of_batches}}
