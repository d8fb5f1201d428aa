SELECT
    topic, partition_no,
    lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    lag(@utc(arrived_at)) OVER in_order AS before_at,
    @utc(arrived_at) AS after_at
FROM topic_messages
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing > 0
