-- Requests and failures per feed and hour.
WITH requests AS (
    SELECT *, NOT coalesce(
        json_type(CASE WHEN json_valid(body) THEN body END) = expected, false) AS unreadable
    FROM (
        SELECT *, 'OBJECT' AS expected FROM media_responses
        UNION BY NAME
        SELECT *, 'visitors' AS feed, 'ARRAY' AS expected FROM visitor_pages
    )
)
SELECT feed, to_timestamp(floor(epoch(run_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
       count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status NOT IN (200, 429)) AS http_errors,
       count(*) FILTER (status = 200 AND unreadable) AS bad_bodies,
       count(DISTINCT account_id) FILTER (status IS DISTINCT FROM 200 OR unreadable)
           AS failing_accounts
FROM requests
GROUP BY ALL
