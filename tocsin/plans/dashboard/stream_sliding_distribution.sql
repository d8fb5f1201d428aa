SELECT
    window_start, window_start + INTERVAL 6 HOUR AS window_end, crisis_type, count(*) AS count,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, crisis_type)::INTEGER AS rank
FROM (
    SELECT
        crisis_type,
        time_bucket(INTERVAL 30 MINUTE, event_time) - to_minutes(30 * unnest(range(12))) AS window_start
    FROM @posts
    WHERE is_crisis AND event_time IS NOT NULL
)
GROUP BY window_start, crisis_type
