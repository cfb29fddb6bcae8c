-- Every bronze file with its JSON document, what its name says and why it is rejected, if it is.
WITH every_file AS (
    SELECT 'media' AS feed, * FROM media_files
    UNION ALL SELECT 'media_engagement', * FROM engagement_files
    UNION ALL SELECT 'visitors', * FROM visitor_files
), named AS (
    SELECT *, CASE WHEN json_valid(content) THEN content END AS doc,
           '(?:^|/)' || feed || '_([^/]+)_(\d{8}_\d{6})\.json$' AS name_pattern
    FROM every_file
)
SELECT feed, file_path, landed_at, content, strlen(content) AS size_bytes, doc,
       regexp_extract(file_path, name_pattern, 1) AS media_id,
       try_strptime(regexp_extract(file_path, name_pattern, 2), '%Y%m%d_%H%M%S') AS snapshot_ts,
       CASE WHEN feed <> 'visitors' AND snapshot_ts IS NULL THEN 'bad_name'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) <> if(feed = 'visitors', 'ARRAY', 'OBJECT') THEN 'wrong_shape'
            WHEN NOT list_has_all(['OBJECT'], json_type(doc, '$[*]')) THEN 'wrong_shape'
       END AS reason
FROM named
