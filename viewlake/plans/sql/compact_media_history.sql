-- Stretches of equal consecutive snapshots.
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts) - row_number() OVER (
               PARTITION BY media_id, load_count, play_count, play_rate, hours_watched,
                            engagement, visitors
               ORDER BY snapshot_ts) AS stretch
    FROM (SELECT DISTINCT * FROM media_snapshots)
), versions AS (
    SELECT * EXCLUDE (snapshot_ts), min(snapshot_ts) AS valid_from, count(*) AS snapshots
    FROM numbered
    GROUP BY ALL
)
SELECT media_id, valid_from,
       lead(valid_from) OVER (PARTITION BY media_id ORDER BY valid_from) AS valid_to,
       snapshots, load_count, play_count, play_rate, hours_watched, engagement, visitors
FROM versions
