SELECT date, count FROM @trend_series(is_crisis)
