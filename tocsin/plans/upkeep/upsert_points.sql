SELECT point_id, vector, title, url, crisis_type, source, id, upsert_id
FROM (
    SELECT * FROM post_vectors
    UNION ALL BY NAME
    SELECT * FROM point_upserts WHERE point_id IS NOT NULL AND @valid_vector(vector)
)
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sent_at DESC NULLS LAST, upsert_id DESC) = 1
