-- Counts and previews of the bronze files and the tables after the whole workflow.
WITH lake AS MATERIALIZED {{files_after_ingestion}},
     media_files AS (SELECT * EXCLUDE (feed) FROM lake WHERE feed = 'media'),
     engagement_files AS (SELECT * EXCLUDE (feed) FROM lake WHERE feed = 'media_engagement'),
     visitor_files AS (SELECT * EXCLUDE (feed) FROM lake WHERE feed = 'visitors'),
     clock AS (SELECT DATE '2025-11-05'), stored AS MATERIALIZED {{tables_from_files}},
checked AS (
    SELECT feed, file_path, doc, aligned,
           if(feed = 'visitors', reason IS NULL, coalesce(json_type(doc) = 'OBJECT', false)) AS ok
    FROM {{bronze_files}} LEFT JOIN {{validate_bronze_engagement}} USING (file_path)
    WHERE file_path LIKE '%.json'
), per_feed AS (
    SELECT feed AS dataset, count(file_path) AS files, count(*) FILTER (NOT ok) AS unreadable,
           if(feed = 'media_engagement', count(*) FILTER (ok AND NOT aligned), NULL) AS misaligned,
           if(feed = 'visitors', sum(if(ok, json_array_length(doc), 0)), NULL)::BIGINT AS records
    FROM (SELECT unnest(['media', 'media_engagement', 'visitors']) AS feed)
    LEFT JOIN checked USING (feed)
    GROUP BY feed
), filled AS (
    SELECT table_name, list_sum([*COLUMNS(* EXCLUDE (table_name))]) AS known
    FROM (SELECT table_name, (COLUMNS(* EXCLUDE (table_name)) IS NOT NULL)::INT FROM stored)
), per_table AS (
    SELECT table_name AS dataset, count(known) AS rows,
           coalesce(sum(len(column_names) - known), 0)::BIGINT AS nulls
    FROM {{table_columns}} LEFT JOIN filled USING (table_name)
    GROUP BY ALL
)
SELECT dataset, item, NULL::VARCHAR AS row_key, value
FROM (
    UNPIVOT (FROM per_feed UNION ALL BY NAME FROM per_table)
    ON COLUMNS(* EXCLUDE (dataset)) INTO NAME item VALUE value
)
UNION ALL
SELECT table_name,
       'preview_' || row_number() OVER (
           PARTITION BY table_name ORDER BY row_key NULLS FIRST, engagement_idx),
       row_key, coalesce(engagement_idx, play_count)
FROM (
    FROM stored
    QUALIFY 5 >= if(
        table_name = 'fact_media_engagement',
        row_number() OVER (PARTITION BY table_name ORDER BY row_key DESC, engagement_idx DESC),
        row_number() OVER (PARTITION BY table_name ORDER BY row_key NULLS FIRST))
)
