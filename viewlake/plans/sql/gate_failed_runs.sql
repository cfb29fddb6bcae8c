-- Each run's failed request, and the files that it holds or releases.
WITH log AS MATERIALIZED (
    SELECT account_id, run_at,
           ['media', 'media_engagement', 'visitors'][feeds_done + 1] AS failed_feed,
           max(run_at) FILTER (feeds_done = 3)
               OVER (PARTITION BY account_id ORDER BY run_at) AS gold_as_of,
           min(run_at) FILTER (feeds_done = 3)
               OVER (PARTITION BY account_id ORDER BY run_at DESC) AS released_at
    FROM {{whole_runs}}
), lake AS MATERIALIZED (
    SELECT landed.*, released_at
    FROM {{landed_files}} landed JOIN log ON (landed.account_id, landed_at) = (log.account_id, run_at)
), current_media AS (
    WITH media_files AS (
        SELECT file_path, landed_at, content FROM lake WHERE feed = 'media' AND released_at NOTNULL
    )
    SELECT format('media_{}_{}.json', media_id, strftime(snapshot_ts, '%Y%m%d_%H%M%S')) AS name
    FROM {{fact_media}}
), requests AS (
    SELECT account_id, run_at, feed AS failed_feed, min(media_id) AS media_id,
           first(status ORDER BY media_id) AS status
    FROM {{decoded_polls}} WHERE status IS DISTINCT FROM 200 OR decoded IS NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT DISTINCT account_id, run_at, 'visitors' AS failed_feed, page, status
    FROM (
        SELECT account_id, run_at, coalesce(max(page), 0) + 1 AS page
        FROM log LEFT JOIN {{readable_pages}} USING (account_id, run_at) GROUP BY ALL
    ) LEFT JOIN visitor_pages USING (account_id, run_at, page)
)
SELECT account_id, run_at, failed_feed, media_id, page, status,
       count(*) FILTER (lake.released_at = run_at) AS files_released,
       count(*) FILTER (landed_at <= run_at AND coalesce(lake.released_at > run_at, true))
           AS files_held,
       gold_as_of,
       count(*) FILTER (
           landed_at = run_at AND feed = 'media'
           AND parse_filename(file_path, 'forward_slash') IN (FROM current_media)) AS gold_media
FROM log LEFT JOIN requests USING (account_id, run_at, failed_feed)
LEFT JOIN lake USING (account_id)
GROUP BY ALL
