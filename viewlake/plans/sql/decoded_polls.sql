-- Each distinct media response, and whether all of its run's responses in that feed are sound.
SELECT responses.*, decoded,
       bool_and(coalesce(status = 200, false) AND decoded IS NOT NULL)
           OVER (PARTITION BY account_id, run_at, feed) AS feed_ok
FROM (SELECT DISTINCT * FROM media_responses) responses
LEFT JOIN {{decoded_payloads}} ON spelling = md5(body)
