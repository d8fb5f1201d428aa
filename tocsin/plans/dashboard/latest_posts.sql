SELECT
    row_number() OVER (ORDER BY event_time DESC NULLS LAST, record_id)::INTEGER AS rank,
    record_id, id, title, timestamp, author, url, source, crisis_type
FROM @posts
WHERE crisis_type IS DISTINCT FROM 'none'
QUALIFY rank <= 50
