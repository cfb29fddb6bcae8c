-- The rows in which the tables from the files differ from those from the history.
WITH clock AS (SELECT DATE '2025-10-16'), stored AS (
    SELECT 'removed' AS alone, * FROM {{tables_from_history}}
    UNION ALL BY NAME SELECT 'added' AS alone, * FROM {{tables_from_files}}
), compared AS (
    SELECT table_name, row_key, engagement_idx, if(count(*) = 1, min(alone), 'changed') AS change,
           count(DISTINCT [COLUMNS(* EXCLUDE (
               alone, table_name, row_key, engagement_idx, ingested_at, recency_days))])
    FROM stored
    GROUP BY table_name, row_key, engagement_idx
)
SELECT table_name, row_key, engagement_idx, change,
       coalesce(list(field ORDER BY field) FILTER (variants > 1), []) AS changed_columns
FROM (
    UNPIVOT compared ON COLUMNS(* EXCLUDE (table_name, row_key, engagement_idx, change))
    INTO NAME field VALUE variants
)
GROUP BY ALL
HAVING change <> 'changed' OR max(variants) > 1
