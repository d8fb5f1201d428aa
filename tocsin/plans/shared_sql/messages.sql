SELECT
    topic, partition_no, msg_offset, @utc(arrived_at) AS arrived_at, value, body,
    topic IN ('reddit_posts', 'bluesky_posts', 'google_news_posts') AS is_post_topic,
    body ->> 'id' AS id,
    body ->> 'title' AS title,
    body ->> 'timestamp' AS timestamp,
    body ->> 'author' AS author,
    body ->> 'url' AS url,
    body ->> 'source' AS source
FROM (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
    FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
)
