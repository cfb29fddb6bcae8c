-- Each sound response against the payload before it.
WITH timeline AS (
    SELECT feed, media_id, run_at, decoded
    FROM {{decoded_polls}} WHERE status = 200 AND decoded IS NOT NULL
    UNION ALL
    SELECT feed, media_id, NULL, decoded
    FROM ingest_state JOIN {{decoded_payloads}} ON spelling = md5(payload)
)
SELECT feed, media_id, run_at, lag(decoded) OVER in_order IS NOT NULL AS has_previous,
       decoded IS DISTINCT FROM lag(decoded) OVER in_order AS changed
FROM timeline
WINDOW in_order AS (PARTITION BY feed, media_id ORDER BY run_at NULLS FIRST)
QUALIFY run_at IS NOT NULL
