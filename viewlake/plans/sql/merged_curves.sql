-- Each media's curve after merging the curve files into the history, and whether a file won.
SELECT * FROM (
    SELECT *, true AS from_file FROM {{latest_curve_files}}
    UNION ALL BY NAME
    SELECT *, false AS from_file FROM {{latest_engagement_snapshot}}
)
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, from_file DESC) = 1
