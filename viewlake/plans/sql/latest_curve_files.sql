-- Each media's latest usable curve file.
SELECT * EXCLUDE (file_path)
FROM {{scan_engagement_json}}
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, file_path DESC) = 1
