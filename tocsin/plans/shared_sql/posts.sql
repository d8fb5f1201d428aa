SELECT
    * REPLACE (@utc(processing_time) AS processing_time),
    @iso_time(timestamp) AS event_time,
    nullif(lower(@stripped(title)), '') AS title_key,
    coalesce(crisis_type NOT IN ('', 'none'), false) AS is_crisis,
    coalesce(list_contains(@labels, crisis_type), false) AS is_allowed,
    coalesce(author NOT IN ('', 'None'), false) AS has_author,
    CASE
        WHEN starts_with(source, 'r/') THEN 'reddit'
        WHEN starts_with(source, 'Bluesky:') THEN 'bluesky'
        WHEN source = 'Google News RSS' THEN 'news'
        ELSE 'other'
    END AS platform
FROM stored_posts
