-- Each run through all three feeds: how many feeds succeed, and its visitor batch.
WITH media_feeds AS (
    SELECT account_id, run_at,
           min(CASE WHEN feed_ok IS NOT false THEN 2 WHEN feed = 'media' THEN 0 ELSE 1 END) AS sound
    FROM (
        SELECT account_id, run_at, feed, feed_ok FROM {{decoded_polls}}
        UNION ALL BY NAME SELECT account_id, run_at FROM visitor_pages
    )
    GROUP BY ALL
), runs AS (
    SELECT account_id, run_at FROM media_feeds WHERE sound = 2
)
SELECT account_id, run_at, if(batch IS NULL, sound, 3) AS feeds_done, batch
FROM media_feeds LEFT JOIN {{batches_of_runs}} USING (account_id, run_at)
