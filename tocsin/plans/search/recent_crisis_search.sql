SELECT
    query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, point_id)::INTEGER AS rank,
    point_id, score, title, crisis_type, event_time
FROM @scored(post_vectors)
JOIN (SELECT source, id, max(event_time) AS event_time FROM @posts GROUP BY ALL) USING (source, id)
WHERE crisis_type NOT IN ('', 'none') AND event_time BETWEEN '2024-01-19 12:30:45' AND '2024-01-20 12:30:45'
QUALIFY rank <= 5
