SELECT
    title_key, record_id, title, timestamp, source, crisis_type,
    count(*) OVER (PARTITION BY title_key) AS copies
FROM @posts
WHERE crisis_type IS DISTINCT FROM 'none' AND title_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY event_time DESC NULLS LAST, record_id) = 1
