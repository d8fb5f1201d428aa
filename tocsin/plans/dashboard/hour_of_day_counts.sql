SELECT crisis_type, strftime(event_time, '%H:00') AS hour, count(*) AS count
FROM @posts
WHERE is_crisis AND event_time BETWEEN '2024-01-19 12:30:45' AND '2024-01-20 12:30:45'
GROUP BY ALL
