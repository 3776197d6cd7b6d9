WITH x AS (
  SELECT l.context_id, e.test_group,
    min(CASE WHEN (l.state_name IN ('begin_email', 'begin_phone') AND l.transition_name IN ('prepare_email', 'prepare_phone'))
               OR (l.state_name IN ('begin_pwd', 'begin_phone_pwd') AND l.transition_name LIKE 'prepare_pwd%')
               OR (l.state_name = 'begin_hybrid_login' AND l.transition_name = 'prepare_hybrid')
               OR (l.state_name = 'begin_hybrid_pwd' AND l.transition_name IN ('prepare_hybrid_pwd', 'prepare_hybrid_pwd_ot'))
             THEN l.evnt_ts END) AS first_shown_ts,
    min(CASE WHEN l.ok = 1 AND ((l.state_name IN ('begin_pwd', 'begin_phone_pwd') AND l.transition_name IN ('process_pwd', 'process_pwd_ot', 'process_phone_pwd'))
               OR (l.state_name = 'begin_hybrid_pwd' AND l.transition_name IN ('process_hybrid_pwd', 'process_hybrid_pwd_ot')))
             THEN l.evnt_ts END) AS first_success_ts
  FROM funnel_ev l JOIN exposure e ON e.context_id = l.context_id GROUP BY ALL
)
SELECT context_id, test_group, first_shown_ts, first_success_ts, first_success_ts - first_shown_ts AS millis
FROM x WHERE first_shown_ts IS NOT NULL AND first_success_ts IS NOT NULL AND first_success_ts >= first_shown_ts
