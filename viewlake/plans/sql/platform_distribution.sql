-- Visitors per platform.
SELECT platform, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM {{dedup_visitors}} WHERE platform IS NOT NULL GROUP BY platform
