-- The pages of each run up to the first that is short, missing or broken.
SELECT * EXCLUDE (page_records) FROM {{readable_pages}}
