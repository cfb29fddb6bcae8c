-- All five tables as one, from the history and a relation called clock.
WITH media AS {{latest_media_snapshot}}, points AS {{explode_engagement}},
     visitors AS {{dedup_visitors}}
SELECT * FROM {{rows_of_tables}}
