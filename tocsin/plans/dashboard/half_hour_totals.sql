WITH bins AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS date, count(*) AS count
    FROM @posts
    WHERE is_crisis AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT date, coalesce(count, 0) AS count
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 30 MINUTE)) AS date FROM bins)
LEFT JOIN bins USING (date)
