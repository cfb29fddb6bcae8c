-- Visitors per browser.
SELECT browser, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM {{dedup_visitors}} WHERE browser IS NOT NULL GROUP BY browser
