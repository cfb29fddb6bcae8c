-- Each column of a relation called profiled, with its type as Spark names it.
WITH counts AS (
    SELECT count(*) AS row_count,
           {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} AS '\0'
    FROM profiled
)
SELECT column_name,
       CASE facts.type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(facts.type) END AS data_type,
       row_count, facts.filled AS non_null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE facts)
