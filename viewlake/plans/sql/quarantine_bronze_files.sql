-- The files that must not reach silver.
SELECT feed, file_path, reason, size_bytes FROM {{bronze_files}} WHERE reason IS NOT NULL
