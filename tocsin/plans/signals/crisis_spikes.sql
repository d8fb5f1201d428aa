SELECT
    crisis_type, date, count,
    coalesce(sum(count) OVER (
        PARTITION BY crisis_type ORDER BY date
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS previous_day,
    24 * count / nullif(previous_day, 0) AS ratio
FROM (
    SELECT crisis_type, date_trunc('hour', event_time) AS date, count(*) AS count
    FROM @posts
    WHERE is_crisis AND event_time IS NOT NULL
    GROUP BY ALL
)
QUALIFY count >= 3 AND 8 * count >= previous_day
