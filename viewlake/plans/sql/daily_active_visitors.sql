-- Active, new and returning visitors per day.
SELECT day, count(DISTINCT visitor_key) AS active_visitors,
       count(DISTINCT visitor_key) FILTER (first_day = day) AS new_visitors,
       count(DISTINCT visitor_key) FILTER (first_day < day) AS returning_visitors
FROM {{visitor_history}} JOIN {{first_days}} USING (visitor_key)
WHERE day IS NOT NULL
GROUP BY day
