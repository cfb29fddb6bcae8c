-- A full rebuild of the gold media table from merged silver, and the rows that a file touched.
WITH media AS {{merge_fact_media}}, points AS {{merge_fact_media_engagement}}, touched AS (
    SELECT media_id FROM media WHERE action <> 'kept'
    UNION SELECT media_id FROM {{merged_curves}} WHERE from_file
)
SELECT *, media_id IN (SELECT media_id FROM touched) AS refreshed FROM {{performance_of_media}}
