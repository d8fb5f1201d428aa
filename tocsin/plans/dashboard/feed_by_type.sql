WITH candidates AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY crisis_type ORDER BY event_time DESC NULLS LAST, record_id) AS place
    FROM @posts
    WHERE is_crisis
    QUALIFY place <= 50
),
firsts AS (
    SELECT * FROM candidates WHERE title_key IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY crisis_type, title_key)
)
SELECT
    crisis_type, row_number() OVER (PARTITION BY crisis_type ORDER BY place)::INTEGER AS rank,
    record_id, title, timestamp, source, url
FROM firsts
QUALIFY rank <= 10
