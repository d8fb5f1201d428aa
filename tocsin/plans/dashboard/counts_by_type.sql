SELECT
    unit, crisis_type,
    date_trunc(CASE unit WHEN 'week' THEN 'minute' ELSE unit END, event_time)::TIMESTAMP AS date,
    count(*) AS count
FROM (SELECT *, unnest(['minute', 'hour', 'day', 'week']) AS unit FROM @posts WHERE is_crisis)
GROUP BY ALL
