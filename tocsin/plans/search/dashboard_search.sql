WITH candidates AS (
    SELECT
        *, lower(@stripped(title)) AS title_key,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, point_id) AS place
    FROM @scored(post_vectors)
    WHERE query_text <> ''
    QUALIFY place <= 20
),
firsts AS (
    SELECT * FROM candidates WHERE title_key <> ''
    QUALIFY place = min(place) OVER (PARTITION BY query_id, title_key)
)
SELECT
    query_id, row_number() OVER (PARTITION BY query_id ORDER BY place)::INTEGER AS rank, point_id,
    round(cosine, 2) AS score, title, coalesce(crisis_type, 'none') AS crisis_type, coalesce(url, '#') AS url
FROM firsts
QUALIFY rank <= 5
