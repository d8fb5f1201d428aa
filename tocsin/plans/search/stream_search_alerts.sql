SELECT upsert_id, query_id, @utc(sent_at) AS sent_at, point_id, score, title, crisis_type
FROM @scored(point_upserts)
WHERE score >= 0.6 AND query_text <> '' AND point_id IS NOT NULL AND crisis_type IS DISTINCT FROM 'none'
