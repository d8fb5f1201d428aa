SELECT
    record_id,
    list_transform(counts, lambda n: (n / greatest(length, 1))::FLOAT) AS vector
FROM (
    SELECT
        record_id,
        list_transform(
            range(384), lambda slot: len(list_filter(slots, lambda used: used = slot))::DOUBLE
        ) AS counts,
        sqrt(list_inner_product(counts, counts)) AS length
    FROM (SELECT record_id, @word_slots(title) AS slots FROM @posts WHERE title_key IS NOT NULL)
)
