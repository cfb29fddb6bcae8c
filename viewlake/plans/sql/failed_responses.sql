-- The media responses without status 200 or without a JSON object as body.
SELECT feed, media_id, run_at, account_id, status, body
FROM {{decoded_polls}}
WHERE status IS DISTINCT FROM 200 OR decoded IS NULL
