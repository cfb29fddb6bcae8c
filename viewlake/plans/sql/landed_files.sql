-- Every file that ingestion of all three feeds lands, in its account's folder.
WITH batches AS MATERIALIZED {{whole_runs}}, polls AS (
    SELECT responses.*, feeds_done = 3 AS saved
    FROM {{decoded_polls}} responses JOIN batches USING (account_id, run_at)
    WHERE list_position(['media', 'media_engagement'], feed) <= feeds_done
), files AS (
    SELECT feed, account_id, run_at, file_path, body AS content FROM {{changes_among_polls}}
    UNION ALL
    SELECT 'visitors', account_id, run_at, file_path,
           '[' || string_agg(record, ',' ORDER BY record_no) || ']'
    FROM {{records_of_batches}} GROUP BY ALL
)
SELECT feed, account_id, format('account-{}/{}', account_id, file_path) AS file_path,
       run_at AS landed_at, content
FROM files
