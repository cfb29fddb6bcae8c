-- Every path and JSON type in each feed's files.
SELECT feed, replace(regexp_replace(fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS path,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT file_path) AS files,
       min(landed_at) AS first_landed_at
FROM {{bronze_files}}, json_tree(doc)
GROUP BY 1, 2, 3
