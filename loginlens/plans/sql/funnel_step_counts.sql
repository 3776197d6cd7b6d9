WITH s AS (
  SELECT test_group, exper_name, context_id, r_page_shown AS page_shown, r_email_shown AS email_shown,
    r_email_submit AS email_submit, email_success, r_pwd_shown AS pwd_shown, pwd_submit, pwd_success,
    r_hybrid_shown AS hybrid_shown, r_hybrid_submit AS hybrid_submit, hybrid_success,
    r_hybrid_pwd_shown AS hybrid_pwd_shown, hybrid_pwd_submit, hybrid_pwd_success, hybrid_pwd_change,
    auth_success, signup, r_missing_tracking AS missing_tracking
  FROM fact_flags
),
u AS (UNPIVOT s ON COLUMNS(* EXCLUDE (test_group, exper_name, context_id)) INTO NAME step VALUE v)
SELECT test_group, exper_name, step, count(DISTINCT CASE WHEN v = 1 THEN context_id END) AS contexts
FROM u GROUP BY ALL
