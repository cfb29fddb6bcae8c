-- Flat visitor records with their batch and the UTC day of their activity.
WITH typed AS (
    SELECT * EXCLUDE (created_at, last_active_at),
           try_cast(
               regexp_replace(
                   regexp_extract(
                       trim(COLUMNS('^(created_at|last_active_at)$'), ' '),
                       '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?$'),
                   '(T[\d:.]+)$', '\1Z')
               AS TIMESTAMPTZ)
    FROM visitor_records
)
SELECT visitor_key, created_at, last_active_at, last_event_key, load_count, play_count,
       identifying_event_key, visitor_identity.name, visitor_identity.email,
       visitor_identity.org.name AS org_name, visitor_identity.org.title AS org_title,
       user_agent_details.*, batch_id, record_no, batch_ts,
       timezone('UTC', last_active_at)::DATE AS day
FROM typed
