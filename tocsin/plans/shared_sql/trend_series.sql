WITH recent AS (
    SELECT $1 AS series, event_time
    FROM @posts
    WHERE is_crisis AND event_time BETWEEN '2024-01-20 00:30:00' AND '2024-01-20 12:30:00'
),
grains AS (
    SELECT
        series,
        CASE WHEN count(DISTINCT date_trunc('minute', event_time)) > 10 THEN 30 ELSE 1 END AS grain_minutes
    FROM recent
    GROUP BY ALL
),
bins AS (
    SELECT
        series, grain_minutes,
        time_bucket(to_minutes(grain_minutes), event_time) AS date, count(*) AS count
    FROM recent JOIN grains USING (series)
    GROUP BY ALL
),
calendar AS (
    SELECT series, grain_minutes, unnest(generate_series(min(date), max(date), INTERVAL 30 MINUTE)) AS date
    FROM bins
    WHERE grain_minutes = 30
    GROUP BY series, grain_minutes
)
SELECT series, date, grain_minutes, coalesce(count, 0) AS count
FROM calendar FULL JOIN bins USING (series, grain_minutes, date)
