-- The history's visitor table after merging the visitor files.
WITH candidates AS (
    SELECT *, true AS incoming FROM {{fact_visitors}}
    UNION ALL BY NAME
    SELECT *, false AS incoming FROM {{dedup_visitors}}
)
SELECT * EXCLUDE (incoming),
       CASE WHEN NOT incoming THEN 'kept'
            WHEN count(*) OVER (PARTITION BY visitor_key) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY visitor_key ORDER BY last_active_at DESC NULLS LAST, incoming DESC) = 1
