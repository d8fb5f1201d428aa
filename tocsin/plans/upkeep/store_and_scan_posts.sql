SELECT record_id, id, title, timestamp, author, url, source, event_time, processing_time, crisis_type
FROM @posts
WHERE event_time BETWEEN '2024-01-19 12:30:45' AND '2024-01-20 12:30:45'
