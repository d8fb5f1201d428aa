WITH items AS (
    SELECT
        fetch_id, @utc(fetched_at) AS fetched_at, feed_name,
        (generate_subscripts(feed, 1) - 1)::INTEGER AS position, unnest(feed) AS item
    FROM bluesky_pages
),
flat AS (
    SELECT
        * EXCLUDE (item),
        item.post.uri AS uri,
        item.post.cid AS id,
        item.post.author.handle AS author,
        replace(item.post.record.text, chr(10), '') AS title,
        left(title, 100) AS opening,
        @iso_time(item.post.indexed_at) AS indexed,
        coalesce(nullif(try(item.feed_context ->> 'type'), ''), item.feed_context) AS tag
    FROM items
),
scores AS (
    SELECT fetch_id, position, lang, count(*) AS hits
    FROM (SELECT fetch_id, position, unnest(@words(opening)) AS word FROM flat)
    JOIN (SELECT DISTINCT word, lang FROM stop_words) USING (word)
    GROUP BY fetch_id, position, lang
    QUALIFY hits = max(hits) OVER (PARTITION BY fetch_id, position)
)
SELECT flat.*, lang
FROM flat
LEFT JOIN (
    SELECT fetch_id, position, min(lang) AS lang FROM scores GROUP BY ALL HAVING count(*) = 1
) USING (fetch_id, position)
