SELECT
    topic, partition_no, count(*) AS posts, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) FILTER (@stripped(title) <> '') AS indexed
FROM @messages
WHERE is_post_topic
GROUP BY ALL
