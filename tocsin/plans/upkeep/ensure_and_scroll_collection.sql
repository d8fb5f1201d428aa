SELECT
    row_number() OVER (ORDER BY point_id)::INTEGER AS position,
    point_id, title, url, crisis_type, source, id,
    384 AS dim, 'Cosine' AS metric, count(*) OVER () AS points
FROM post_vectors
WHERE @valid_vector(vector)
QUALIFY position <= 5
