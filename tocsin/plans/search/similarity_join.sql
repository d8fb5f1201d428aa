SELECT query_id, point_id, score, title, crisis_type, source
FROM @scored(post_vectors)
WHERE score >= 0.6
