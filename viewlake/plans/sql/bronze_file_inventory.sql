-- Number, size and freshness of the data files in each folder.
SELECT feed, regexp_extract(file_path, '^(.*)/', 1) AS folder,
       count(*) FILTER (is_data) AS files,
       count(*) FILTER (NOT is_data) AS other_files,
       coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS total_bytes,
       max(size_bytes) FILTER (is_data) AS max_bytes,
       max(landed_at) FILTER (is_data) AS last_landed_at
FROM (SELECT *, ends_with(file_path, '.json') AS is_data FROM {{bronze_files}})
GROUP BY ALL
