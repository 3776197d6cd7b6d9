SELECT * FROM daily_segments
