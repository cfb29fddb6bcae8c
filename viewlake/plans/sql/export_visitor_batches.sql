-- One file per landing time of the visitor history.
SELECT format('visitors_{}_batch_{}.json', stamp, count(*)) AS file_name, count(*) AS records,
       first(visitor_key ORDER BY batch_id, record_no) AS first_visitor_key,
       count(visitor_identity.email) AS emails, coalesce(sum(play_count), 0)::BIGINT AS plays
FROM (SELECT DISTINCT *, strftime(batch_ts, '%Y%m%d_%H%M%S') AS stamp FROM visitor_records)
GROUP BY stamp
