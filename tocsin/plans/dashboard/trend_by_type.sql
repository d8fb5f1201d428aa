SELECT series AS crisis_type, date, grain_minutes, count FROM @trend_series(crisis_type)
