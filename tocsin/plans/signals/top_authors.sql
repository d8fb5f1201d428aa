SELECT
    crisis_type,
    row_number() OVER (PARTITION BY crisis_type ORDER BY titles DESC, posts DESC, author)::INTEGER AS rank,
    author, titles, posts
FROM (
    SELECT crisis_type, author, count(DISTINCT title_key) AS titles, count(*) AS posts
    FROM @posts
    WHERE is_crisis AND has_author AND title_key IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
