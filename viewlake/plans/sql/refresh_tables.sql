-- The gold media table, from the bronze files.
WITH media AS {{fact_media}}, points AS {{fact_media_engagement}}
SELECT * FROM {{performance_of_media}}
