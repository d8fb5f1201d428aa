WITH candidates AS (
    SELECT *, row_number() OVER (ORDER BY event_time DESC NULLS LAST, record_id) AS place
    FROM @posts
    WHERE crisis_type IS DISTINCT FROM 'none'
    QUALIFY place <= 50
),
firsts AS (
    SELECT * FROM candidates WHERE title_key IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY title_key)
),
-- Icon and color class of a card, by crisis type.
styles(crisis_type, icon, color) AS (
    VALUES
        ('natural_disaster', '🌪️', 'warning'),
        ('terrorist_attack', '🔫', 'danger'),
        ('cyberattack', '💻', 'primary'),
        ('pandemic', '🦠', 'info'),
        ('war', '🚨', 'danger'),
        ('financial_crisis', '📉', 'info'),
        ('civil_unrest', '🔥', 'dark'),
        ('infrastructure_failure', '🏗️', 'light'),
        ('environmental_crisis', '🌿', 'success'),
        ('crime', '🚓', 'secondary')
)
SELECT
    row_number() OVER (ORDER BY place)::INTEGER AS rank, record_id,
    coalesce(icon, '⚠️') || ' ' || title AS heading, coalesce(crisis_type, 'none') AS crisis_type,
    timestamp, source, coalesce(url, '#') AS url, coalesce(color, 'secondary') AS color
FROM firsts LEFT JOIN styles USING (crisis_type)
QUALIFY rank <= 10
