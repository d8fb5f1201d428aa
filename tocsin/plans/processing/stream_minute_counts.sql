SELECT crisis_type, date_trunc('minute', event_time) AS date, count(*) AS count
FROM (
    SELECT @keyword_label(title) AS crisis_type, @iso_time(timestamp) AS event_time
    FROM @messages
    WHERE is_post_topic
)
WHERE crisis_type <> 'none' AND event_time IS NOT NULL
GROUP BY ALL
