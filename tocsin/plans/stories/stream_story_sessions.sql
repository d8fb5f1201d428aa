WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY title_key ORDER BY event_time) AS pause
    FROM @posts
    WHERE is_crisis AND event_time IS NOT NULL AND title_key IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 2 HOUR) OVER (PARTITION BY title_key ORDER BY event_time) AS wave
    FROM marked
)
SELECT title_key, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS posts
FROM numbered
GROUP BY title_key, wave
