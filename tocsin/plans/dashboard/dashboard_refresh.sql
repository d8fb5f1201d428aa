SELECT 'trend' AS view_name, strftime(date, '%Y-%m-%d %H:%M') AS item, count AS value FROM @crisis_trend
UNION ALL SELECT 'distribution', crisis_type, count FROM @crisis_distribution
UNION ALL SELECT 'heatmap', crisis_type || '@' || hour, count FROM @hour_of_day_counts
UNION ALL SELECT 'feed', rank::VARCHAR, record_id FROM @live_feed
