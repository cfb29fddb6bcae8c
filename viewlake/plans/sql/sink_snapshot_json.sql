-- The statistics snapshots that land, as their file names identify them.
SELECT format('account-{}/{}', account_id, file_path) AS file_path, media_id,
       date_trunc('second', timezone('America/Los_Angeles', run_at)) AS snapshot_ts,
       load_count, play_count
FROM {{ingest_media_stats}} landed
QUALIFY run_at = max(run_at) OVER (PARTITION BY account_id, landed.file_path)
