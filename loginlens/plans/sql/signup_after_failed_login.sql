WITH r AS (
  SELECT context_id, min(evnt_ts) AS rejected_ts FROM login_ev
  WHERE int_error_code <> '#' AND (
    (state_name IN ('begin_pwd', 'begin_phone_pwd') AND transition_name IN ('process_pwd', 'process_pwd_ot', 'process_phone_pwd'))
    OR (state_name = 'begin_hybrid_pwd' AND transition_name IN ('process_hybrid_pwd', 'process_hybrid_pwd_ot')))
  GROUP BY 1
),
s AS (
  SELECT DISTINCT r.context_id FROM r JOIN first_copy f ON f.context_id = r.context_id, params p
  WHERE f.biz_evnt_key = 23 AND f.evnt_dt = p.d AND f.feed_name = 'signup_ui' AND f.state_name <> 'experiment_check'
    AND f.context_id NOT IN (SELECT context_id FROM blocked_contexts) AND f.evnt_ts_epoch + f.evnt_ts_msecs > r.rejected_ts
)
SELECT e.test_group, count(*) AS exposed, count(r.rejected_ts) AS rejected, count(s.context_id) AS signups,
  count(s.context_id) / nullif(count(r.rejected_ts), 0) AS signup_rate
FROM exposure e LEFT JOIN r ON r.context_id = e.context_id LEFT JOIN s ON s.context_id = e.context_id
GROUP BY 1
