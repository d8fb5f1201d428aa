SELECT
    platform,
    count(*) AS posts,
    count(*) FILTER (id IS NULL OR id = '') AS no_id,
    count(*) FILTER (title_key IS NULL) AS blank_title,
    count(*) FILTER (timestamp IS NULL) AS no_time,
    count(*) FILTER (timestamp IS NOT NULL AND event_time IS NULL) AS bad_time,
    count(*) FILTER (event_time > processing_time) AS future_time,
    count(*) FILTER (NOT is_allowed) AS invalid_label,
    count(*) FILTER (is_crisis) AS chart_posts,
    count(*) FILTER (crisis_type IS DISTINCT FROM 'none') AS feed_posts
FROM @posts
GROUP BY platform
