SELECT
    *,
    CASE
        WHEN filtered IS NOT NULL THEN filtered
        WHEN uri IS NOT NULL
            AND row_number() OVER (PARTITION BY uri, filtered ORDER BY fetched_at, fetch_id, position) > 1
            THEN 'repeat'
        WHEN indexed IS NOT NULL AND replace(uri, 'at://', '') LIKE '%/%/%' THEN 'published'
        ELSE 'unconvertible'
    END AS outcome
FROM (
    SELECT
        *,
        CASE
            WHEN feed_name = 'whats_hot' AND tag IS DISTINCT FROM 't-news' THEN 'off_topic'
            WHEN coalesce(@stripped(title), '') = '' THEN 'blank'
            WHEN lang IS DISTINCT FROM 'en' THEN 'not_english'
        END AS filtered
    FROM @feed_items
)
