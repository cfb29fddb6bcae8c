-- Each day of the statistics history after loading the files.
WITH loaded AS (
    SELECT *
    FROM (SELECT * FROM {{scan_media_json}} UNION ALL BY NAME SELECT * FROM media_snapshots)
    QUALIFY row_number() OVER (
        PARTITION BY media_id, snapshot_ts ORDER BY file_path DESC NULLS LAST) = 1
)
SELECT snapshot_ts::DATE AS snapshot_date, count(file_path) > 0 AS rewritten,
       count(*) AS snapshots, count(DISTINCT media_id) AS media,
       coalesce(sum(play_count), 0)::BIGINT AS plays
FROM loaded
GROUP BY ALL
