WITH per AS (
  SELECT browser_type, device_type, is_cookied, context_id, max(r_missing_tracking) AS g FROM fact_flags GROUP BY ALL
)
SELECT browser_type, device_type, is_cookied, count(*) AS contexts, CAST(sum(g) AS BIGINT) AS gaps, sum(g) / count(*) AS gap_rate
FROM per GROUP BY ALL
