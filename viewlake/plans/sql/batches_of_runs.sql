-- The batch of each run in a relation called runs, null if it fails, carrying the cursor along.
WITH RECURSIVE feeds AS (
    SELECT account_id, run_at, row_number() OVER (PARTITION BY account_id ORDER BY run_at) AS turn,
           flatten(list(page_records ORDER BY page)) AS feed, bool_or(last) AS ends
    FROM runs LEFT JOIN {{readable_pages}} USING (account_id, run_at)
    GROUP BY account_id, run_at
), keyed AS (
    SELECT *, [record ->> 'visitor_key' FOR record IN feed] AS keys FROM feeds
), turns (account_id, turn, taken, cursor_key) AS (
    SELECT DISTINCT account_id, 0::BIGINT, NULL::BIGINT, latest_visitor_key
    FROM runs LEFT JOIN visitor_cursors USING (account_id)
    UNION ALL
    SELECT keyed.account_id, keyed.turn,
           CASE WHEN cursor_key <> '' AND list_contains(keys, cursor_key)
                THEN list_position(keys, cursor_key) - 1
                WHEN ends THEN len(keys) END AS size,
           CASE WHEN size > 0 THEN keys[1] ELSE cursor_key END
    FROM turns JOIN keyed ON keyed.account_id = turns.account_id AND keyed.turn = turns.turn + 1
)
SELECT account_id, run_at, feed[1:taken] AS batch FROM feeds JOIN turns USING (account_id, turn)
