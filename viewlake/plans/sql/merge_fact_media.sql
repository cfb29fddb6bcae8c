-- The history's media table after merging the statistics files.
WITH stored AS {{latest_media_snapshot}}, candidates AS (
    SELECT *, if(media_id IN (SELECT media_id FROM stored), 'updated', 'inserted') AS action
    FROM {{fact_media}}
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM stored
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, action = 'kept') = 1
