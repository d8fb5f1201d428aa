SELECT feed_name, fetched_at::DATE AS day, outcome, count(*) AS items
FROM @feed_outcomes
GROUP BY ALL
