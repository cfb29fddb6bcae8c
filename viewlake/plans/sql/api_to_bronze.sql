-- The outcome of each run and feed.
WITH steps AS (
    SELECT *, unnest(['media', 'media_engagement', 'visitors']) AS feed, unnest([0, 1, 2]) AS step
    FROM {{whole_runs}}
), polls AS (
    SELECT responses.*, feeds_done = 3 AS saved
    FROM {{decoded_polls}} responses JOIN steps USING (account_id, run_at, feed)
    WHERE step < feeds_done
), landed AS (
    SELECT account_id, run_at, feed, count(*) AS files, count(*) AS records
    FROM {{changes_among_polls}} GROUP BY ALL
    UNION ALL
    SELECT account_id, run_at, feed, 1, len(batch) FROM steps WHERE step = 2 AND len(batch) > 0
)
SELECT account_id, run_at, feed,
       CASE WHEN step > feeds_done THEN 'skipped' WHEN step = feeds_done THEN 'failed'
            WHEN files IS NULL THEN 'unchanged' ELSE 'landed' END AS outcome,
       coalesce(files, 0) AS files, coalesce(records, 0) AS records
FROM steps LEFT JOIN landed USING (account_id, run_at, feed)
