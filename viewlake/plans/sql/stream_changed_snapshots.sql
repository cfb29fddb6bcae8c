-- The sound responses that differ from the one before.
WITH polls AS (
    SELECT *, true AS saved FROM {{decoded_polls}} WHERE status = 200 AND decoded IS NOT NULL
)
SELECT feed, media_id, run_at,
       row_number() OVER (PARTITION BY feed, media_id ORDER BY run_at)::INT AS change_no, body
FROM {{changes_among_polls}}
