-- Visitors rolled up to their organisations.
SELECT lower(trim(org_name, ' ')) AS org, count(*) AS visitors,
       count(DISTINCT nullif(lower(trim(email, ' ')), '')) AS contacts,
       coalesce(sum(play_count), 0)::BIGINT AS plays,
       count(*) FILTER (last_active_at >= '2025-09-24 00:00:00+00') AS active_visitors,
       max(last_active_at) AS last_active_at
FROM {{dedup_visitors}}
WHERE org <> ''
GROUP BY org
