-- The rows of a relation called polls that differ from the last payload saved before them.
WITH seeds AS (
    SELECT feed, media_id, decoded AS seed
    FROM ingest_state JOIN {{decoded_payloads}} ON spelling = md5(payload)
)
SELECT polls.*,
       format('raw-data/{0}/{0}_{1}_{2}.json', feed, media_id,
              strftime(timezone('America/Los_Angeles', run_at), '%Y%m%d_%H%M%S')) AS file_path
FROM polls LEFT JOIN seeds USING (feed, media_id)
QUALIFY decoded IS DISTINCT FROM coalesce(
    last_value(CASE WHEN saved THEN decoded END IGNORE NULLS) OVER (
        PARTITION BY feed, media_id ORDER BY run_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    seed)
