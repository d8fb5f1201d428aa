SELECT
    row_number() OVER (ORDER BY count(*) DESC, crisis_type)::INTEGER AS rank,
    crisis_type, count(*) AS count
FROM @posts
WHERE is_crisis AND event_time BETWEEN '2024-01-20 06:30:45' AND '2024-01-20 12:30:45'
GROUP BY crisis_type
