-- Every usable statistics file as a typed row. JSON text keeps its quotes, so it casts to null.
SELECT media_id, snapshot_ts, file_path,
       try_cast(regexp_extract(doc -> 'load_count', '^-?\d+$') AS BIGINT) AS load_count,
       try_cast(regexp_extract(doc -> 'play_count', '^-?\d+$') AS BIGINT) AS play_count,
       try_cast((doc -> 'play_rate')::VARCHAR AS DOUBLE) AS play_rate,
       try_cast((doc -> 'hours_watched')::VARCHAR AS DOUBLE) AS hours_watched,
       try_cast((doc -> 'engagement')::VARCHAR AS DOUBLE) AS engagement,
       try_cast(regexp_extract(doc -> 'visitors', '^-?\d+$') AS BIGINT) AS visitors
FROM {{bronze_files}}
WHERE feed = 'media' AND reason IS NULL
