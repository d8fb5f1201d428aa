SELECT
    title_key,
    sum(count(*)) OVER (PARTITION BY title_key)::BIGINT AS posts,
    count(*) OVER (PARTITION BY title_key) AS labels,
    crisis_type AS majority_label,
    count(*) AS majority_posts
FROM @posts
WHERE is_allowed AND title_key IS NOT NULL
GROUP BY title_key, crisis_type
QUALIFY labels > 1 AND row_number() OVER (PARTITION BY title_key ORDER BY count(*) DESC, crisis_type) = 1
