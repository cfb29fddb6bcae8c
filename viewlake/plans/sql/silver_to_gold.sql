-- Rows and plays of each class in the gold tables.
WITH performance AS {{fact_media_performance}},
labelled (table_name, class_column, label, play_count) AS (
    SELECT 'fact_media_performance', 'play_rate_class', play_rate_class, play_count FROM performance
    UNION ALL
    SELECT 'fact_media_performance', 'hours_class', hours_class, play_count FROM performance
    UNION ALL
    SELECT 'fact_audience_insights', 'visitor_segment', visitor_segment, play_count
    FROM {{fact_audience_insights}}
)
SELECT table_name, class_column, label, count(*) AS row_count,
       coalesce(sum(play_count), 0)::BIGINT AS plays
FROM labelled
GROUP BY ALL
