WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY author ORDER BY event_time) AS pause
    FROM @posts
    WHERE has_author AND event_time IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY author ORDER BY event_time) AS burst
    FROM marked
)
SELECT
    author, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS posts,
    count(*) FILTER (is_crisis) AS crisis_posts, count(DISTINCT title_key) AS titles
FROM numbered
GROUP BY author, burst
HAVING posts >= 3
