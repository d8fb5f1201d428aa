WITH uses AS (
    SELECT DISTINCT record_id, crisis_type, event_time, unnest(@words(title)) AS word
    FROM @posts
    WHERE is_crisis AND event_time BETWEEN '2024-01-19 06:30:45' AND '2024-01-20 12:30:45'
),
counts AS (
    SELECT
        crisis_type, word,
        count(*) FILTER (event_time >= '2024-01-20 06:30:45') AS recent,
        count(*) - recent AS earlier,
        recent / (earlier + 1) AS lift
    FROM uses
    WHERE word NOT IN (SELECT word FROM stop_words)
    GROUP BY crisis_type, word
)
SELECT
    crisis_type,
    row_number() OVER (PARTITION BY crisis_type ORDER BY lift DESC, recent DESC, word)::INTEGER AS rank,
    word, recent, earlier, lift
FROM counts
WHERE recent > 0
QUALIFY rank <= 10
