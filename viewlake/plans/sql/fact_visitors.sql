-- Each visitor's most recently active record in the bronze files.
SELECT * EXCLUDE (landed_at, file_path, record_no),
       TIMESTAMPTZ '2025-10-16 12:00:00+00' AS ingested_at
FROM {{scan_visitors_json}}
QUALIFY row_number() OVER (
    PARTITION BY visitor_key
    ORDER BY last_active_at DESC NULLS LAST, landed_at DESC, file_path DESC, record_no DESC) = 1
