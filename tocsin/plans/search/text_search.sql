WITH posts AS (SELECT *, 384 AS dim FROM @posts WHERE title_key IS NOT NULL),
requests AS (SELECT *, 384 AS dim FROM search_requests WHERE query_text <> ''),
post_counts AS (
    SELECT record_id, slot, count(*) AS n, sqrt(sum(n * n) OVER (PARTITION BY record_id)) AS length
    FROM (SELECT record_id, unnest(@word_slots(title)) AS slot FROM posts)
    GROUP BY record_id, slot
),
request_counts AS (
    SELECT query_id, slot, count(*) AS n, sqrt(sum(n * n) OVER (PARTITION BY query_id)) AS length
    FROM (SELECT query_id, unnest(@word_slots(query_text)) AS slot FROM requests)
    GROUP BY query_id, slot
),
cosines AS (
    SELECT query_id, record_id, sum(p.n * r.n) / min(p.length * r.length) AS cosine
    FROM post_counts AS p JOIN request_counts AS r USING (slot)
    GROUP BY ALL
),
scored AS (
    SELECT query_id, record_id, round(coalesce(cosine, 0), 6) AS score, title, crisis_type, url
    FROM requests JOIN posts USING (dim) LEFT JOIN cosines USING (query_id, record_id)
)
SELECT
    query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, record_id)::INTEGER AS rank,
    record_id, score, title, crisis_type, url
FROM scored
QUALIFY rank <= 5
