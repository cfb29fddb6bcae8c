-- Declared and real size of every visitor batch, and how often each field is filled.
WITH fields AS (
    SELECT file_path, CASE WHEN reason IS NULL THEN doc END AS batch,
           unnest(['visitor_key', 'created_at', 'last_active_at', 'last_event_key', 'load_count',
                   'play_count', 'identifying_event_key', 'visitor_identity',
                   'user_agent_details']) AS field
    FROM {{bronze_files}}
    WHERE feed = 'visitors'
)
SELECT file_path, field,
       try_cast(regexp_extract(file_path, '_batch_(\d{1,18})\.json$', 1) AS BIGINT)
           AS declared_records,
       json_array_length(batch)::BIGINT AS records,
       list_count([record ->> field FOR record IN json_extract(batch, '$[*]')]) AS non_null_count
FROM fields
