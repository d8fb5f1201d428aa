SELECT fetch_id, position, title, lang, lang IS NOT DISTINCT FROM 'en' AS is_english
FROM @feed_items
WHERE @stripped(title) <> ''
