SELECT topic, partition_no, msg_offset, arrived_at, source, id, title
FROM @messages
QUALIFY source IS NULL OR id IS NULL
    OR row_number() OVER (PARTITION BY source, id ORDER BY arrived_at, topic, partition_no, msg_offset) = 1
