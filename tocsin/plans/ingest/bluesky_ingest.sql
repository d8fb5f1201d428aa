SELECT
    'bluesky_posts' AS topic, id, title, @wire_time(indexed) AS timestamp, author,
    regexp_replace(replace(uri, 'at://', ''), '^([^/]*)/[^/]*/', 'https://bsky.app/profile/\1/post/') AS url,
    'Bluesky: ' || array_to_string(
        list_transform(string_split(feed_name, '_'), lambda word: upper(word[1]) || lower(word[2:])), ' '
    ) AS source
FROM @feed_outcomes
WHERE outcome = 'published'
