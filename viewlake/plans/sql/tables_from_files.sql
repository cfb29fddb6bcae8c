-- All five tables as one, from the bronze files and a relation called clock.
WITH media AS {{fact_media}}, points AS {{fact_media_engagement}}, visitors AS {{fact_visitors}}
SELECT * FROM {{rows_of_tables}}
