SELECT
    record_id, id, title, timestamp, author, url, source, processing_time, crisis_type,
    count(*) OVER same_post AS copies
FROM @posts
WINDOW same_post AS (PARTITION BY id, title, timestamp, author, url, source)
QUALIFY row_number() OVER (same_post ORDER BY processing_time, record_id) = 1
