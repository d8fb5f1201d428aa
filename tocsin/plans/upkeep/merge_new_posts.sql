WITH versions AS (
    SELECT *, processing_time AS seen_at, false AS is_message FROM @posts
    UNION ALL BY NAME
    SELECT *, arrived_at AS seen_at, true AS is_message FROM @messages
)
SELECT
    id, title, timestamp, author, url, source, seen_at,
    CASE
        WHEN bool_and(is_message) OVER (PARTITION BY source, id) THEN 'inserted'
        WHEN is_message THEN 'updated'
        ELSE 'kept'
    END AS action
FROM versions
WHERE source IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, id
    ORDER BY seen_at DESC, is_message DESC, record_id DESC,
        topic DESC, partition_no DESC, msg_offset DESC) = 1
