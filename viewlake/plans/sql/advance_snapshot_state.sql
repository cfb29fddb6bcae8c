-- The saved payloads after all responses.
WITH moved AS (
    SELECT feed, media_id, count(*) AS changes, max(run_at) AS changed_at,
           arg_max(body, run_at) AS body
    FROM {{landed_snapshots}}
    GROUP BY ALL
)
SELECT feed, media_id, coalesce(changes, 0) AS changes, changed_at,
       try_cast((try_cast(coalesce(body, payload) AS JSON) -> 'engagement')::VARCHAR AS DOUBLE)
           AS engagement,
       coalesce(body, payload) AS payload
FROM ingest_state FULL JOIN moved USING (feed, media_id)
