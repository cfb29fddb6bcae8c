-- The streamed media table ends up as a rebuild would leave it.
SELECT * FROM {{fact_media}}
