-- The JSON records in a relation called records, flat and typed.
WITH fields AS (
    SELECT *, record ->> 'created_at' AS created_at, record ->> 'last_active_at' AS last_active_at
    FROM records
)
SELECT record ->> 'visitor_key' AS visitor_key,
       try_cast(
           regexp_replace(
               regexp_extract(
                   trim(COLUMNS('^(created_at|last_active_at)$'), ' '),
                   '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?$'),
               '(T[\d:.]+)$', '\1Z')
           AS TIMESTAMPTZ),
       record ->> 'last_event_key' AS last_event_key,
       try_cast(regexp_extract(record -> 'load_count', '^-?\d+$') AS BIGINT) AS load_count,
       try_cast(regexp_extract(record -> 'play_count', '^-?\d+$') AS BIGINT) AS play_count,
       record ->> 'identifying_event_key' AS identifying_event_key,
       record ->> '$.visitor_identity.name' AS name,
       record ->> '$.visitor_identity.email' AS email,
       record ->> '$.visitor_identity.org.name' AS org_name,
       record ->> '$.visitor_identity.org.title' AS org_title,
       record ->> '$.user_agent_details.browser' AS browser,
       record ->> '$.user_agent_details.browser_version' AS browser_version,
       record ->> '$.user_agent_details.platform' AS platform,
       CASE (record -> '$.user_agent_details.mobile')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END AS mobile,
       landed_at, file_path, record_no
FROM fields
