WITH bins AS (
    SELECT
        min(processing_time) AS first_at, max(processing_time) AS last_at, count(*) AS posts,
        bool_and(crisis_type IS NOT DISTINCT FROM 'none') AS silent
    FROM @posts
    GROUP BY time_bucket(INTERVAL 15 MINUTE, processing_time)
),
runs AS (
    SELECT
        *,
        row_number() OVER (ORDER BY first_at)
            - row_number() OVER (PARTITION BY silent ORDER BY first_at) AS run
    FROM bins
)
SELECT min(first_at) AS first_at, max(last_at) AS last_at, count(*) AS bins, sum(posts)::BIGINT AS posts
FROM runs
WHERE silent
GROUP BY run
HAVING sum(posts) >= 5
