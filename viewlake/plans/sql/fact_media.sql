-- Each media's latest usable statistics file.
SELECT load_count, play_count, play_rate, hours_watched, engagement, visitors, media_id, snapshot_ts
FROM {{scan_media_json}}
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, file_path DESC) = 1
