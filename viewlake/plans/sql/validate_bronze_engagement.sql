-- Readability and array lengths of every curve file.
WITH arrays AS (
    SELECT file_path, coalesce(json_type(doc) = 'OBJECT', false) AS readable,
           CASE WHEN json_type(doc, '$.engagement_data') = 'ARRAY'
                THEN doc ->> '$.engagement_data[*]' END AS views,
           CASE WHEN json_type(doc, '$.rewatch_data') = 'ARRAY'
                THEN doc ->> '$.rewatch_data[*]' END AS rewatches
    FROM {{bronze_files}}
    WHERE feed = 'media_engagement'
)
SELECT file_path, readable,
       len(views)::INT AS engagement_length, len(rewatches)::INT AS rewatch_length,
       list_count(views)::INT AS engagement_non_null,
       list_count(rewatches)::INT AS rewatch_non_null,
       coalesce(len(views) = len(rewatches), false) AS aligned
FROM arrays
