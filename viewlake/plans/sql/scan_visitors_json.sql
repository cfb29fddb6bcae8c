-- Every record of every usable visitor file, flat and typed.
WITH records AS {{visitor_file_records}}
SELECT * FROM {{columns_of_records}}
