SELECT date_trunc('minute', event_time) AS date, count(*) AS count
FROM @posts
WHERE is_crisis AND event_time IS NOT NULL
GROUP BY ALL
