WITH RECURSIVE posts AS MATERIALIZED (
    SELECT record_id, title_key, processing_time, title, crisis_type
    FROM @posts
    WHERE crisis_type IS DISTINCT FROM 'none' AND title_key IS NOT NULL
),
shown AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY processing_time, record_id) = 1
    UNION ALL
    SELECT posts.*
    FROM shown JOIN posts
        ON posts.title_key = shown.title_key
        AND posts.processing_time >= shown.processing_time + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY posts.title_key ORDER BY posts.processing_time, posts.record_id) = 1
)
SELECT * FROM shown
