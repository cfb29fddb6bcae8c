-- The profile of each silver table.
(WITH profiled AS {{fact_media}} SELECT 'fact_media' AS table_name, * FROM {{profile_of_table}})
UNION ALL
(WITH profiled AS {{fact_media_engagement}}
 SELECT 'fact_media_engagement', * FROM {{profile_of_table}})
UNION ALL
(WITH profiled AS {{fact_visitors}} SELECT 'fact_visitors', * FROM {{profile_of_table}})
