SELECT
    topic, partition_no, msg_offset,
    CASE WHEN list_contains(json_keys(body), 'source') THEN source ELSE topic END AS source_label,
    title, author, url
FROM @messages
WHERE is_post_topic AND body IS NOT NULL
