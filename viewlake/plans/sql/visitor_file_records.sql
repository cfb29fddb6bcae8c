-- Every record of every usable visitor file, as JSON.
SELECT landed_at, file_path, generate_subscripts(doc -> '$[*]', 1) - 1 AS record_no,
       unnest(doc -> '$[*]') AS record
FROM {{bronze_files}}
WHERE feed = 'visitors' AND reason IS NULL
