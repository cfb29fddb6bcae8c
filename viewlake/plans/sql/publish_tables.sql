-- The five tables from the history, and after merging the files.
WITH clock AS (SELECT DATE '2025-10-16'), merged AS (
    WITH media AS {{merge_fact_media}}, points AS {{merge_fact_media_engagement}},
         visitors AS {{merge_fact_visitors}}
    SELECT * FROM {{rows_of_tables}}
), stored AS (
    SELECT 1 AS version, true AS present, * FROM {{tables_from_history}}
    UNION ALL BY NAME SELECT 2 AS version, true AS present, * FROM merged
)
SELECT version, table_name, count(present) AS row_count, count(DISTINCT row_key) AS distinct_keys,
       sum(coalesce(play_count, engagement_count, 0))::BIGINT AS total, column_names
FROM (SELECT unnest([1, 2]) AS version, * FROM {{table_columns}})
LEFT JOIN stored USING (version, table_name)
GROUP BY ALL
