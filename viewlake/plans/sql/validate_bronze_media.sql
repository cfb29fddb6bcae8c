-- Every top-level field of every readable statistics file.
SELECT file_path, field.key AS metric, try_cast(field.value::VARCHAR AS DOUBLE) AS value
FROM {{bronze_files}}, json_each(doc) AS field
WHERE feed = 'media' AND json_type(doc) = 'OBJECT'
