-- Both requests of each tracked media, answered from its account's latest run.
WITH requests AS (
    SELECT media_id, unnest(['media', 'media_engagement']) AS feed, account_id,
           '/stats/medias/' || media_id || unnest(['.json', '/engagement']) AS endpoint,
           (SELECT max(run_at) FROM media_responses WHERE account_id = tracked.account_id) AS run_at
    FROM tracked_media tracked
)
SELECT DISTINCT requests.*, status, body,
       coalesce(status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'), false) AS ok
FROM requests LEFT JOIN media_responses USING (media_id, feed, account_id, run_at)
