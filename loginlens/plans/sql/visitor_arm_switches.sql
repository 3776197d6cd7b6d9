WITH f AS (
  SELECT context_id, visitor_id, evnt_dt, test_group FROM labelled_all WHERE is_exposure
  QUALIFY row_number() OVER (PARTITION BY context_id ORDER BY evnt_ts ASC NULLS FIRST, evnt_key ASC) = 1
)
SELECT visitor_id, count(DISTINCT context_id) AS contexts,
  count(DISTINCT CASE WHEN test_group = 'Test' THEN context_id END) AS test_contexts,
  count(DISTINCT CASE WHEN test_group = 'Control' THEN context_id END) AS control_contexts,
  min(evnt_dt) AS first_day, max(evnt_dt) AS last_day
FROM f WHERE visitor_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT CASE WHEN test_group = 'Test' THEN context_id END) > 0
   AND count(DISTINCT CASE WHEN test_group = 'Control' THEN context_id END) > 0
