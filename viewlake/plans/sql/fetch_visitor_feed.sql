-- The records of the pulls that reach a short page.
WITH complete AS (
    SELECT * FROM {{readable_pages}} QUALIFY bool_or(last) OVER (PARTITION BY account_id, run_at)
)
SELECT account_id, run_at, page, (n - 1)::INT AS pos,
       record ->> 'visitor_key' AS visitor_key, record ->> 'last_active_at' AS last_active_at,
       try_cast(regexp_extract(record -> 'load_count', '^-?\d+$') AS BIGINT) AS load_count,
       try_cast(regexp_extract(record -> 'play_count', '^-?\d+$') AS BIGINT) AS play_count
FROM (
    SELECT *, generate_subscripts(page_records, 1) AS n, unnest(page_records) AS record
    FROM complete
)
