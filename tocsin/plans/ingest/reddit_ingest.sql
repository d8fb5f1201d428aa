SELECT
    'reddit_posts' AS topic, id, title, @wire_time(created) AS timestamp,
    coalesce(author, 'None') AS author,
    'https://www.reddit.com' || permalink AS url,
    'r/' || subreddit AS source
FROM (
    SELECT
        *,
        CASE WHEN created_utc >= -62135596800 AND created_utc < 253402300800
        THEN make_timestamp(
            floor(created_utc)::BIGINT * 1000000 + round((created_utc - floor(created_utc)) * 1e6)::BIGINT)
        END AS created
    FROM reddit_submissions
)
WHERE lower(subreddit) IN (
    'news', 'worldnews', 'politics', 'geopolitics', 'breakingnews', 'internationalnews', 'economics', 'law')
