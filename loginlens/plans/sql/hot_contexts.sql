WITH c AS (
  SELECT context_id, count(DISTINCT evnt_key) AS event_count FROM event_log, params p
  WHERE evnt_dt = p.d AND biz_evnt_key = 23 GROUP BY 1
)
SELECT context_id, event_count, CAST(row_number() OVER (ORDER BY event_count DESC, context_id ASC NULLS LAST) AS INTEGER) AS rnk
FROM c
