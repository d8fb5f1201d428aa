WITH running AS (
    SELECT
        title_key, record_id, crisis_type,
        min(processing_time) OVER so_far AS first_at,
        processing_time AS alerted_at,
        count(*) OVER so_far AS posts,
        count(DISTINCT author) OVER so_far AS authors
    FROM @posts
    WHERE is_crisis AND has_author AND title_key IS NOT NULL
    WINDOW so_far AS (PARTITION BY title_key ORDER BY processing_time, record_id)
)
SELECT * EXCLUDE (authors)
FROM running
WHERE authors = 3
QUALIFY posts = min(posts) OVER (PARTITION BY title_key)
