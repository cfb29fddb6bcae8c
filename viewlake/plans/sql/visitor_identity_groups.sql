-- The keys that reach each other through shared emails.
WITH RECURSIVE emails AS (
    SELECT DISTINCT visitor_key, nullif(lower(trim(visitor_identity.email, ' ')), '') AS email
    FROM visitor_records WHERE visitor_key IS NOT NULL
), reachable (visitor_key, other_key) AS (
    SELECT visitor_key, visitor_key FROM emails
    UNION
    SELECT reachable.visitor_key, far.visitor_key
    FROM reachable
    JOIN emails near ON near.visitor_key = other_key
    JOIN emails far ON far.email = near.email
)
SELECT reachable.visitor_key, min(other_key) AS group_key,
       count(DISTINCT other_key) AS group_visitors, count(DISTINCT email) AS group_emails
FROM reachable JOIN emails ON emails.visitor_key = other_key
GROUP BY ALL
