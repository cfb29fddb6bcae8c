-- What lands when each media feed is ingested on its own.
WITH polls AS (SELECT *, true AS saved FROM {{decoded_polls}} WHERE feed_ok)
SELECT * FROM {{changes_among_polls}}
