-- The profile of the flat visitor history.
WITH profiled AS (SELECT * EXCLUDE (batch_id, record_no) FROM {{flatten_visitors}})
SELECT * FROM {{profile_of_table}}
