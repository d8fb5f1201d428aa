SELECT
    topic, partition_no, msg_offset,
    CASE
        WHEN body IS NOT NULL THEN 'ok'
        WHEN octet_length(value) > 0 THEN 'malformed'
        ELSE 'empty'
    END AS status,
    id, title, timestamp, author, url, source, @iso_time(timestamp) AS event_time
FROM @messages
