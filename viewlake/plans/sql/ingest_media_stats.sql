-- The statistics snapshots that land.
SELECT media_id, run_at, account_id, file_path,
       try_cast(regexp_extract(body -> 'load_count', '^-?\d+$') AS BIGINT) AS load_count,
       try_cast(regexp_extract(body -> 'play_count', '^-?\d+$') AS BIGINT) AS play_count
FROM {{landed_snapshots}}
WHERE feed = 'media'
