WITH stored AS (
    SELECT coalesce(source, '') AS source, coalesce(id, '') AS id, count(*) AS n
    FROM @posts
    WHERE title_key IS NOT NULL
    GROUP BY ALL
),
indexed AS (
    SELECT coalesce(source, '') AS source, coalesce(id, '') AS id, count(*) AS n
    FROM post_vectors
    GROUP BY ALL
)
SELECT
    source, id, coalesce(stored.n, 0) AS posts, coalesce(indexed.n, 0) AS points,
    CASE
        WHEN points = 0 THEN 'not_indexed'
        WHEN posts = 0 THEN 'orphan'
        WHEN posts = points THEN 'matched'
        ELSE 'count_differs'
    END AS status
FROM stored FULL JOIN indexed USING (source, id)
