-- The audience from the bronze files together with all that ingestion lands.
WITH batches AS {{whole_runs}}, landed AS (
    SELECT run_at AS landed_at, format('account-{}/{}', account_id, file_path) AS file_path,
           record_no, record
    FROM {{records_of_batches}} batch_records
    QUALIFY run_at = max(run_at) OVER (PARTITION BY account_id, batch_records.file_path)
), records AS (
    SELECT * FROM {{visitor_file_records}} ANTI JOIN landed USING (file_path)
    UNION ALL BY NAME SELECT * FROM landed
)
SELECT visitor_key, last_active_at,
       (DATE '2025-11-05' - timezone('UTC', last_active_at)::DATE)::INT AS recency_days,
       load_count + play_count AS frequency,
       CASE WHEN frequency >= 5 THEN 'Frequent' WHEN frequency >= 2 THEN 'Occasional'
            ELSE 'Rare' END AS visitor_segment
FROM {{columns_of_records}}
QUALIFY row_number() OVER (
    PARTITION BY visitor_key
    ORDER BY last_active_at DESC NULLS LAST, landed_at DESC, file_path DESC, record_no DESC) = 1
