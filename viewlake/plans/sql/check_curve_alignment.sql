-- The array lengths of each curve snapshot.
SELECT DISTINCT media_id, snapshot_ts,
       len(engagement_data)::INT AS engagement_length, len(rewatch_data)::INT AS rewatch_length,
       list_count(engagement_data)::INT AS engagement_non_null,
       list_count(rewatch_data)::INT AS rewatch_non_null,
       coalesce(engagement_length = rewatch_length, false) AS aligned
FROM engagement_snapshots
