WITH lab AS (
  SELECT context_id, 'hybrid_shown' AS label, 0 AS idx, evnt_ts FROM funnel_ev WHERE state_name = 'begin_hybrid_login' AND transition_name = 'prepare_hybrid'
  UNION ALL SELECT context_id, 'hybrid_submit', 1, evnt_ts FROM funnel_ev WHERE state_name = 'begin_hybrid_login' AND transition_name IN ('process_hybrid', 'process_next')
  UNION ALL SELECT context_id, 'hybrid_pwd_shown', 2, evnt_ts FROM funnel_ev WHERE state_name = 'begin_hybrid_pwd' AND transition_name IN ('prepare_hybrid_pwd', 'prepare_hybrid_pwd_ot')
  UNION ALL SELECT context_id, 'hybrid_pwd_submit', 3, evnt_ts FROM funnel_ev WHERE state_name = 'begin_hybrid_pwd' AND (transition_name IN ('process_hybrid_pwd', 'process_hybrid_pwd_ot') OR su)
  UNION ALL SELECT context_id, 'email_shown', 4, evnt_ts FROM funnel_ev WHERE state_name IN ('begin_email', 'begin_phone') AND transition_name IN ('prepare_email', 'prepare_phone')
  UNION ALL SELECT context_id, 'email_submit', 5, evnt_ts FROM funnel_ev WHERE state_name IN ('begin_email', 'begin_phone') AND transition_name IN ('process_email', 'process_next', 'process_phone')
  UNION ALL SELECT context_id, 'pwd_shown', 6, evnt_ts FROM funnel_ev WHERE state_name IN ('begin_pwd', 'begin_phone_pwd') AND transition_name LIKE 'prepare_pwd%'
  UNION ALL SELECT context_id, 'pwd_submit', 7, evnt_ts FROM funnel_ev WHERE state_name IN ('begin_pwd', 'begin_phone_pwd') AND (transition_name IN ('process_pwd', 'process_pwd_ot', 'process_phone_pwd') OR su)
),
first_hit AS (
  SELECT context_id, label, idx, bool_or(evnt_ts IS NULL) AS has_null, min(evnt_ts) AS ts FROM lab GROUP BY ALL
),
paths AS (
  SELECT e.context_id, e.test_group,
    coalesce(string_agg(f.label, '>' ORDER BY f.has_null DESC, CASE WHEN f.has_null THEN NULL ELSE f.ts END ASC, f.idx ASC), '') AS path
  FROM exposure e LEFT JOIN first_hit f ON f.context_id = e.context_id GROUP BY e.context_id, e.test_group
),
c AS (SELECT test_group, path, count(*) AS contexts FROM paths GROUP BY ALL)
SELECT test_group, path, contexts, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY test_group ORDER BY contexts DESC, path ASC) AS rnk FROM c
) WHERE rnk <= 10
