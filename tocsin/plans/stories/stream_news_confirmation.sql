WITH posts AS MATERIALIZED (SELECT * FROM @posts WHERE event_time IS NOT NULL AND title_key IS NOT NULL)
SELECT
    social.record_id, social.title_key, news.record_id AS news_record_id,
    epoch_us(news.event_time - social.event_time) / 1e6 AS delay_seconds
FROM (SELECT * FROM posts WHERE is_crisis AND platform IN ('reddit', 'bluesky')) AS social
LEFT JOIN (SELECT * FROM posts WHERE platform = 'news') AS news
    ON news.title_key = social.title_key
    AND news.event_time BETWEEN social.event_time AND social.event_time + INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY social.record_id ORDER BY news.event_time, news.record_id) = 1
