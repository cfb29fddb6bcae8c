-- The profile of each gold table.
(WITH profiled AS {{fact_media_performance}}
 SELECT 'fact_media_performance' AS table_name, * FROM {{profile_of_table}})
UNION ALL
(WITH profiled AS {{fact_audience_insights}}
 SELECT 'fact_audience_insights', * FROM {{profile_of_table}})
