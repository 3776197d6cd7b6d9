WITH c AS (
  SELECT test_group, context_id,
    coalesce(hybrid_email_submit_pub_cred, '#') AS hybrid_email_submit_pub_cred,
    coalesce(hybrid_pwd_render_pub_cred, '#') AS hybrid_pwd_render_pub_cred,
    coalesce(hybrid_pwd_submit_pub_cred, '#') AS hybrid_pwd_submit_pub_cred,
    coalesce(regular_email_submit_pub_cred, '#') AS regular_email_submit_pub_cred,
    coalesce(regular_pwd_render_pub_cred, '#') AS regular_pwd_render_pub_cred,
    coalesce(regular_pwd_submit_pub_cred, '#') AS regular_pwd_submit_pub_cred,
    coalesce(last_pub_cred, '#') AS last_pub_cred
  FROM context_fact
),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (test_group, context_id)) INTO NAME step VALUE cred),
t AS (SELECT test_group, count(DISTINCT context_id) AS n FROM context_fact GROUP BY 1)
SELECT u.test_group, u.step, u.cred, count(DISTINCT u.context_id) AS contexts,
  count(DISTINCT u.context_id) / any_value(t.n) AS share
FROM u JOIN t ON t.test_group = u.test_group
GROUP BY u.test_group, u.step, u.cred
