WITH arrivals AS (
    SELECT title_key, platform, count(*) AS posts, min(event_time) AS first_at
    FROM @posts
    WHERE is_crisis AND event_time IS NOT NULL AND title_key IS NOT NULL AND platform <> 'other'
    GROUP BY ALL
)
SELECT
    title_key,
    count(*) OVER story AS platforms,
    sum(posts) OVER story::BIGINT AS posts,
    platform AS first_platform,
    first_at,
    epoch_us(lead(first_at) OVER (story ORDER BY first_at, platform) - first_at) / 1e6 AS lead_seconds
FROM arrivals
WINDOW story AS (PARTITION BY title_key)
QUALIFY platforms > 1 AND row_number() OVER (story ORDER BY first_at, platform) = 1
