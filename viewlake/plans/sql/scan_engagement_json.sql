-- Every usable curve file as a typed row.
SELECT media_id, snapshot_ts, file_path,
       try_cast((doc -> 'engagement')::VARCHAR AS DOUBLE) AS engagement,
       try_cast(regexp_extract(doc -> 'engagement_data', '^\[[-\d,nul]*\]$') AS BIGINT[])
           AS engagement_data,
       try_cast(regexp_extract(doc -> 'rewatch_data', '^\[[-\d,nul]*\]$') AS BIGINT[])
           AS rewatch_data
FROM {{bronze_files}}
WHERE feed = 'media_engagement' AND reason IS NULL
