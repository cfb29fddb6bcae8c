-- The records in a relation called batches, as JSON, with the file that they land in.
SELECT account_id, run_at, (generate_subscripts(batch, 1) - 1)::INT AS record_no,
       unnest(batch) AS record,
       format('raw-data/visitors/visitors_{}_batch_{}.json',
              strftime(timezone('America/Los_Angeles', run_at), '%Y%m%d_%H%M%S'),
              len(batch)) AS file_path
FROM batches
