-- The gold media table, from the history.
WITH media AS {{latest_media_snapshot}}, points AS {{explode_engagement}}
SELECT * FROM {{performance_of_media}}
