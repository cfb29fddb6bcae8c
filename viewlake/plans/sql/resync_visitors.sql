-- Each visitor of an account's latest whole pull, against what ingestion had landed by then.
WITH batches AS {{visitor_batches}}, pulls AS (
    SELECT account_id, max(run_at) AS pulled_at FROM {{readable_pages}} WHERE last GROUP BY ALL
), sides AS (
    SELECT true AS pulled, * FROM {{fetch_visitor_feed}} JOIN pulls USING (account_id)
    WHERE run_at = pulled_at
    UNION ALL BY NAME
    SELECT false AS pulled, account_id, run_at, record_no AS pos,
           record ->> 'visitor_key' AS visitor_key, record ->> 'last_active_at' AS last_active_at,
           try_cast(regexp_extract(record -> 'load_count', '^-?\d+$') AS BIGINT) AS load_count,
           try_cast(regexp_extract(record -> 'play_count', '^-?\d+$') AS BIGINT) AS play_count
    FROM {{records_of_batches}} JOIN pulls USING (account_id)
    WHERE run_at <= pulled_at
), latest AS (
    SELECT *, try_cast(
               regexp_replace(
                   regexp_extract(
                       trim(last_active_at, ' '),
                       '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?$'),
                   '(T[\d:.]+)$', '\1Z')
               AS TIMESTAMPTZ) AS active_at
    FROM sides WHERE visitor_key NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY pulled, account_id, visitor_key
        ORDER BY active_at DESC NULLS LAST, run_at DESC, page DESC, pos DESC) = 1
)
SELECT account_id, visitor_key, fresh.run_at,
       CASE WHEN known.run_at IS NULL THEN 'missing'
            WHEN coalesce(known.active_at, '-infinity') > coalesce(fresh.active_at, '-infinity')
                 OR (known.active_at, known.load_count, known.play_count)
                    IS NOT DISTINCT FROM (fresh.active_at, fresh.load_count, fresh.play_count)
            THEN 'current' ELSE 'stale' END AS status,
       fresh.active_at AS last_active_at, fresh.load_count, fresh.play_count,
       known.active_at AS known_active_at
FROM (FROM latest WHERE pulled) fresh
LEFT JOIN (FROM latest WHERE NOT pulled) known USING (account_id, visitor_key)
