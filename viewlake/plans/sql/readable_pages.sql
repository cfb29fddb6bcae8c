-- The sound pages that only full pages precede, with their records as JSON.
WITH parsed AS (
    SELECT DISTINCT account_id, run_at, page, CASE WHEN json_valid(body) THEN body END AS doc
    FROM visitor_pages WHERE status = 200 AND page >= 1
), sound AS (
    SELECT account_id, run_at, page, doc -> '$[*]' AS page_records
    FROM parsed
    WHERE json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
)
SELECT *, len(page_records)::INT AS records,
       coalesce(sum(len(page_records)) OVER earlier, 0)::BIGINT AS first_record,
       len(page_records) < 100 AS last
FROM sound
WINDOW earlier AS (
    PARTITION BY account_id, run_at ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) FILTER (len(page_records) >= 100) OVER earlier = page - 1
