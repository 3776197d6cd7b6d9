WITH per AS (
  SELECT test_group, exper_name, context_id,
    max(CASE WHEN auth_success = 1 THEN 1 ELSE 0 END) AS a, max(CASE WHEN phone_login = 1 THEN 1 ELSE 0 END) AS ph,
    max(CASE WHEN signup = 1 THEN 1 ELSE 0 END) AS s, max(CASE WHEN login_flag = 'Loginable' THEN 1 ELSE 0 END) AS l
  FROM context_fact GROUP BY ALL
)
SELECT test_group, exper_name, count(*) AS contexts, CAST(sum(a) AS BIGINT) AS auth_ok, CAST(sum(ph) AS BIGINT) AS phone,
  CAST(sum(s) AS BIGINT) AS signups, CAST(sum(l) AS BIGINT) AS loginable,
  sum(a) / count(*) AS auth_rate, sum(ph) / count(*) AS phone_rate, sum(s) / count(*) AS signup_rate,
  sum(l) / count(*) AS loginable_rate
FROM per GROUP BY ALL
