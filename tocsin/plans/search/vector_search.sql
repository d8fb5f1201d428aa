SELECT query_id, rank, point_id, round(cosine, 4) AS score, title, crisis_type, url
FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, point_id)::INTEGER AS rank
    FROM @scored(post_vectors)
)
WHERE rank <= 5
