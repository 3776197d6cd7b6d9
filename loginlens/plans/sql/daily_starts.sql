SELECT evnt_dt, CAST(sum(starts) AS BIGINT) AS starts, CAST(sum(CAST(starts AS BIGINT) * count_tokens) AS BIGINT) AS weighted_starts
FROM daily_segments_all GROUP BY evnt_dt
