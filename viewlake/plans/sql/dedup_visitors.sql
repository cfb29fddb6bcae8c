-- Each visitor's most recently active record.
SELECT * EXCLUDE (batch_id, record_no), TIMESTAMPTZ '2025-10-01 12:00:00+00' AS ingested_at
FROM {{flatten_visitors}}
QUALIFY row_number() OVER (
    PARTITION BY visitor_key
    ORDER BY last_active_at DESC NULLS LAST, batch_id DESC, record_no DESC) = 1
