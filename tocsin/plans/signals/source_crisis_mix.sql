SELECT
    *,
    count / sum(count) OVER (PARTITION BY source) AS share,
    sum(count) OVER (PARTITION BY crisis_type) / sum(count) OVER () AS overall_share
FROM (
    SELECT coalesce(source, '') AS source, crisis_type, count(*) AS count
    FROM @posts
    WHERE is_crisis
    GROUP BY ALL
)
