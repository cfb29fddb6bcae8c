-- Visitors, loads and plays for every subset of the device columns.
SELECT grouping(platform, browser, mobile)::INT AS rolled_up, platform, browser, mobile,
       count(*) AS visitors, coalesce(sum(load_count), 0)::BIGINT AS loads,
       coalesce(sum(play_count), 0)::BIGINT AS plays
FROM {{dedup_visitors}}
GROUP BY CUBE (platform, browser, mobile)
HAVING count(*) > 0
