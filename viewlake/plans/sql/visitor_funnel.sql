-- Visitors who load, play and leave an email, per platform.
SELECT platform, count(*) AS visitors,
       count(*) FILTER (load_count > 0) AS loaded,
       count(*) FILTER (load_count > 0 AND play_count > 0) AS played,
       count(*) FILTER (load_count > 0 AND play_count > 0 AND trim(email, ' ') <> '') AS identified,
       played / nullif(loaded, 0) AS play_share, identified / nullif(played, 0) AS identify_share
FROM {{dedup_visitors}}
GROUP BY platform
