-- Shared building blocks of the reference SQL (DuckDB dialect). Each query file is
-- appended to this list of common table expressions. The processed day d is the
-- newest report date in the checkout report minus one day.
params AS (SELECT max(ec_cre_dt) - 1 AS d FROM checkout_report),
open_days AS (SELECT DISTINCT ec_cre_dt - 1 AS evnt_dt FROM checkout_report WHERE ec_cre_dt IS NOT NULL),
markets AS (SELECT * FROM (VALUES ('IN', 1), ('US', 2), ('DE', 3), ('GB', 4), ('AUCA', 5), ('EMEA', 6), ('LATAM', 7), ('APAC', 8)) t(country, pos)),
first_copy AS (
  SELECT * FROM event_log QUALIFY row_number() OVER (PARTITION BY evnt_key ORDER BY load_ts) = 1
),
login_all AS (
  SELECT
    evnt_dt, evnt_key, evnt_ts_epoch + evnt_ts_msecs AS evnt_ts, buyer_ip_country, component,
    coalesce(substring(nullif(regexp_extract(payload, '(?:^|&)browser_type(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100), '#') AS browser_type,
    coalesce(substring(nullif(regexp_extract(payload, '(?:^|&)device_type(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100), '#') AS device_type,
    sessn_id AS user_session_guid, visitor_id,
    CASE WHEN cust_id NOT LIKE 'EAP%' THEN cust_id END AS cust_id,
    coalesce(substring(nullif(regexp_extract(payload, '(?:^|&)buyer_id(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100), '#') AS buyer_id,
    context_id, is_cookied_user,
    substring(nullif(regexp_extract(payload, '(?:^|&)is_cookied(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS is_cookied,
    substring(nullif(regexp_extract(payload, '(?:^|&)login_status(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS login_status,
    state_name, transition_name,
    substring(nullif(regexp_extract(payload, '(?:^|&)ul_process_state(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS ul_process_state,
    int_error_code, int_error_desc,
    substring(nullif(regexp_extract(payload, '(?:^|&)experimentation_experience(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS experimentation_experience,
    substring(nullif(regexp_extract(payload, '(?:^|&)experimentation_treatment(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS experimentation_treatment,
    substring(nullif(regexp_extract(payload, '(?:^|&)pub_cred_type(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS pub_cred_type,
    substring(nullif(regexp_extract(payload, '(?:^|&)login_error(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS login_error
  FROM first_copy
  WHERE biz_evnt_key = 37 AND component = 'login_ui' AND context_id IS NOT NULL AND context_id <> '#'
),
login_ev AS (SELECT l.* FROM login_all l, params p WHERE l.evnt_dt = p.d),
labelled_all AS (
  SELECT l.*,
    EXISTS (SELECT 1 FROM experiment_catalog c WHERE c.id_kind = 'experience'
            AND contains(l.experimentation_experience, CAST(c.exp_id AS VARCHAR))) AS is_exposure,
    CASE WHEN EXISTS (SELECT 1 FROM experiment_catalog c WHERE c.id_kind = 'treatment' AND c.test_group = 'Test'
                      AND contains(l.experimentation_treatment, CAST(c.exp_id AS VARCHAR))) THEN 'Test'
         WHEN EXISTS (SELECT 1 FROM experiment_catalog c WHERE c.id_kind = 'treatment' AND c.test_group = 'Control'
                      AND contains(l.experimentation_treatment, CAST(c.exp_id AS VARCHAR))) THEN 'Control'
         ELSE 'Others' END AS test_group,
    CASE WHEN EXISTS (SELECT 1 FROM experiment_catalog c WHERE c.id_kind = 'experience' AND c.exper_name = 'Hybrid-Uncookied'
                      AND contains(l.experimentation_experience, CAST(c.exp_id AS VARCHAR))) THEN 'Hybrid-Uncookied'
         ELSE 'Hybrid-cookied' END AS exper_name,
    (SELECT c.country FROM experiment_catalog c JOIN markets m ON m.country = c.country
      WHERE c.id_kind = 'experience' AND contains(l.experimentation_experience, CAST(c.exp_id AS VARCHAR))
      ORDER BY m.pos LIMIT 1) AS country
  FROM login_all l
),
exposure_all AS (
  SELECT evnt_dt, user_session_guid, context_id, is_cookied, test_group, exper_name, country, visitor_id, evnt_ts, evnt_key
  FROM labelled_all WHERE is_exposure
  QUALIFY row_number() OVER (PARTITION BY evnt_dt, context_id ORDER BY evnt_ts ASC NULLS FIRST, evnt_key ASC) = 1
),
exposure AS (
  SELECT e.evnt_dt, e.user_session_guid, e.context_id, e.is_cookied, e.test_group, e.exper_name, e.country
  FROM exposure_all e, params p WHERE e.evnt_dt = p.d
),
chk AS (
  SELECT ec_cre_dt AS evnt_dt, ec_token_id AS context_id, subsequent_y_n,
    CASE WHEN xo_product = 'EC' AND test_merch_y_n = 'N' AND intrnl_traffic_y_n = 'N' AND rt_rp_txn_y_n = 'N'
              AND redirect_blacklist_y_n = 'N' AND multi_slr_unilateral_y_n = 'N' AND ec_token_deduped_y_n = 'N'
              AND noise_y_n = 'N' AND cntxt_type NOT IN ('flowlogging', 'WPS-Token', 'Cart-ID') THEN 'Y'
         WHEN xo_product = 'WPS' AND wps_official_conversion_y_n = 'Y' AND wps_bot_y_n = 'N' THEN 'Y'
         ELSE 'N' END AS official_conversion_y_n,
    starts, prepare_rvw_y_n, dones
  FROM checkout_report
),
hist_days AS (SELECT o.evnt_dt FROM open_days o, params p WHERE o.evnt_dt <= p.d),
exposure_checkout_all AS (
  SELECT e.evnt_dt, e.context_id, e.user_session_guid, e.is_cookied, e.test_group, e.exper_name, e.country,
         c.subsequent_y_n, coalesce(c.official_conversion_y_n, 'N') AS official_conversion_y_n,
         c.starts, c.prepare_rvw_y_n, c.dones
  FROM exposure_all e LEFT JOIN chk c ON c.context_id = e.context_id AND c.evnt_dt = e.evnt_dt
  WHERE e.evnt_dt IN (SELECT evnt_dt FROM hist_days)
),
exposure_checkout AS (
  SELECT x.evnt_dt, x.context_id, x.user_session_guid, x.is_cookied, x.test_group, x.exper_name, x.country,
         x.subsequent_y_n, x.official_conversion_y_n, x.starts, x.prepare_rvw_y_n, x.dones
  FROM exposure_checkout_all x, params p WHERE x.evnt_dt = p.d
),
funnel_ev_all AS (
  SELECT *,
    CASE WHEN int_error_code IS NULL OR int_error_code = '#' THEN 1 ELSE 0 END AS ok,
    transition_name IN ('process_2fa', 'process_stepupRequired', 'process_safeRequired') AS su
  FROM login_all
),
funnel_ev AS (SELECT f.* FROM funnel_ev_all f, params p WHERE f.evnt_dt = p.d),
funnel_flags_all AS (
  SELECT evnt_dt, context_id,
    max(buyer_ip_country) AS buyer_ip_country, max(login_status) AS login_status, max(buyer_id) AS buyer_id,
    max(cust_id) AS cust_id, max(browser_type) AS browser_type, max(device_type) AS device_type,
    max(login_error) AS login_error,
    CAST(max(CASE WHEN state_name IN ('begin_email', 'begin_phone') AND transition_name IN ('prepare_email', 'prepare_phone') THEN 1 ELSE 0 END) AS INTEGER) AS email_shown,
    CAST(max(CASE WHEN state_name IN ('begin_email', 'begin_phone') AND transition_name IN ('process_email', 'process_next', 'process_phone') THEN 1 ELSE 0 END) AS INTEGER) AS email_submit,
    CAST(max(CASE WHEN state_name IN ('begin_email', 'begin_phone') AND transition_name IN ('process_email', 'process_next', 'process_phone') AND ok = 1 THEN 1 ELSE 0 END) AS INTEGER) AS email_success,
    CAST(max(CASE WHEN state_name IN ('begin_pwd', 'begin_phone_pwd') AND transition_name LIKE 'prepare_pwd%' THEN 1 ELSE 0 END) AS INTEGER) AS pwd_shown,
    CAST(max(CASE WHEN state_name IN ('begin_pwd', 'begin_phone_pwd') AND (transition_name IN ('process_pwd', 'process_pwd_ot', 'process_phone_pwd') OR su) THEN 1 ELSE 0 END) AS INTEGER) AS pwd_submit,
    CAST(max(CASE WHEN state_name IN ('begin_pwd', 'begin_phone_pwd') AND transition_name IN ('process_pwd', 'process_pwd_ot', 'process_phone_pwd') AND ok = 1 THEN 1 ELSE 0 END) AS INTEGER) AS pwd_success,
    CAST(max(CASE WHEN state_name = 'begin_hybrid_login' AND transition_name = 'prepare_hybrid' THEN 1 ELSE 0 END) AS INTEGER) AS hybrid_shown,
    CAST(max(CASE WHEN state_name = 'begin_hybrid_login' AND transition_name IN ('process_hybrid', 'process_next') THEN 1 ELSE 0 END) AS INTEGER) AS hybrid_submit,
    CAST(max(CASE WHEN state_name = 'begin_hybrid_login' AND transition_name IN ('process_hybrid', 'process_next') AND ok = 1 THEN 1 ELSE 0 END) AS INTEGER) AS hybrid_success,
    CAST(max(CASE WHEN state_name = 'begin_hybrid_pwd' AND transition_name IN ('prepare_hybrid_pwd', 'prepare_hybrid_pwd_ot') THEN 1 ELSE 0 END) AS INTEGER) AS hybrid_pwd_shown,
    CAST(max(CASE WHEN state_name = 'begin_hybrid_pwd' AND (transition_name IN ('process_hybrid_pwd', 'process_hybrid_pwd_ot') OR su) THEN 1 ELSE 0 END) AS INTEGER) AS hybrid_pwd_submit,
    CAST(max(CASE WHEN state_name = 'begin_hybrid_pwd' AND transition_name IN ('process_hybrid_pwd', 'process_hybrid_pwd_ot') AND ok = 1 THEN 1 ELSE 0 END) AS INTEGER) AS hybrid_pwd_success,
    CAST(max(CASE WHEN state_name = 'begin_hybrid_pwd' AND transition_name = 'process_hybrid_pwd_not_you' THEN 1 ELSE 0 END) AS INTEGER) AS hybrid_pwd_change,
    CAST(max(CASE WHEN state_name = 'begin_phone' AND transition_name = 'prepare_email' THEN 1 ELSE 0 END) AS INTEGER) AS phone_email_switch,
    CAST(max(CASE WHEN state_name = 'begin_email' AND transition_name = 'prepare_phone' THEN 1 ELSE 0 END) AS INTEGER) AS email_phone_switch
  FROM funnel_ev_all GROUP BY evnt_dt, context_id
),
funnel_flags AS (SELECT f.* FROM funnel_flags_all f, params p WHERE f.evnt_dt = p.d),
cred_ev AS (
  SELECT evnt_dt, context_id, pub_cred_type, evnt_ts, evnt_key,
    state_name = 'begin_hybrid_login' AND transition_name IN ('process_hybrid', 'process_next') AS c1,
    state_name = 'begin_hybrid_pwd' AND transition_name LIKE 'prepare_hybrid_pwd%' AS c2,
    state_name = 'begin_hybrid_pwd' AND transition_name IN ('process_hybrid_pwd', 'process_hybrid_pwd_ot', 'process_2fa', 'process_stepupRequired', 'process_safeRequired') AS c3,
    state_name IN ('begin_email', 'begin_phone') AND transition_name IN ('process_email', 'process_phone', 'process_next') AS c4,
    state_name = 'begin_pwd' AND transition_name LIKE 'prepare_pwd%' AS c5,
    state_name IN ('begin_pwd', 'begin_phone_pwd') AND transition_name IN ('process_pwd', 'process_pwd_ot', 'process_2fa', 'process_stepupRequired', 'process_safeRequired') AS c6
  FROM login_all WHERE pub_cred_type IS NOT NULL
),
cred1 AS (SELECT evnt_dt, context_id, pub_cred_type FROM cred_ev WHERE c1 QUALIFY row_number() OVER (PARTITION BY evnt_dt, context_id ORDER BY evnt_ts ASC NULLS FIRST, evnt_key ASC) = 1),
cred2 AS (SELECT evnt_dt, context_id, pub_cred_type FROM cred_ev WHERE c2 QUALIFY row_number() OVER (PARTITION BY evnt_dt, context_id ORDER BY evnt_ts ASC NULLS FIRST, evnt_key ASC) = 1),
cred3 AS (SELECT evnt_dt, context_id, pub_cred_type FROM cred_ev WHERE c3 QUALIFY row_number() OVER (PARTITION BY evnt_dt, context_id ORDER BY evnt_ts ASC NULLS FIRST, evnt_key ASC) = 1),
cred4 AS (SELECT evnt_dt, context_id, pub_cred_type FROM cred_ev WHERE c4 QUALIFY row_number() OVER (PARTITION BY evnt_dt, context_id ORDER BY evnt_ts ASC NULLS FIRST, evnt_key ASC) = 1),
cred5 AS (SELECT evnt_dt, context_id, pub_cred_type FROM cred_ev WHERE c5 QUALIFY row_number() OVER (PARTITION BY evnt_dt, context_id ORDER BY evnt_ts ASC NULLS FIRST, evnt_key ASC) = 1),
cred6 AS (SELECT evnt_dt, context_id, pub_cred_type FROM cred_ev WHERE c6 QUALIFY row_number() OVER (PARTITION BY evnt_dt, context_id ORDER BY evnt_ts ASC NULLS FIRST, evnt_key ASC) = 1),
cred7 AS (SELECT evnt_dt, context_id, pub_cred_type FROM cred_ev QUALIFY row_number() OVER (PARTITION BY evnt_dt, context_id ORDER BY evnt_ts DESC NULLS LAST, evnt_key DESC) = 1),
cred_d AS (SELECT c.* FROM cred_ev c, params p WHERE c.evnt_dt = p.d),
context_funnel_all AS (
  SELECT f.*,
    coalesce(c1.pub_cred_type, '#') AS hybrid_email_submit_pub_cred,
    coalesce(c2.pub_cred_type, '#') AS hybrid_pwd_render_pub_cred,
    coalesce(c3.pub_cred_type, '#') AS hybrid_pwd_submit_pub_cred,
    coalesce(c4.pub_cred_type, '#') AS regular_email_submit_pub_cred,
    coalesce(c5.pub_cred_type, '#') AS regular_pwd_render_pub_cred,
    coalesce(c6.pub_cred_type, '#') AS regular_pwd_submit_pub_cred,
    coalesce(c7.pub_cred_type, '#') AS last_pub_cred
  FROM funnel_flags_all f
  LEFT JOIN cred1 c1 USING (evnt_dt, context_id) LEFT JOIN cred2 c2 USING (evnt_dt, context_id)
  LEFT JOIN cred3 c3 USING (evnt_dt, context_id) LEFT JOIN cred4 c4 USING (evnt_dt, context_id)
  LEFT JOIN cred5 c5 USING (evnt_dt, context_id) LEFT JOIN cred6 c6 USING (evnt_dt, context_id)
  LEFT JOIN cred7 c7 USING (evnt_dt, context_id)
),
context_funnel AS (SELECT f.* FROM context_funnel_all f, params p WHERE f.evnt_dt = p.d),
auth_all AS (
  SELECT evnt_key, evnt_dt, evnt_ts_epoch + evnt_ts_msecs AS evnt_ts,
    CASE WHEN json_valid(th) AND regexp_extract(th, '[{,]\s*"user_session_guid"\s*:\s*("(?:[^"\\]|\\.)*"|-?[0-9][0-9.eE+-]*|true|false|null)', 1) <> ''
         THEN substring(json_extract_string('{"v":' || regexp_extract(th, '[{,]\s*"user_session_guid"\s*:\s*("(?:[^"\\]|\\.)*"|-?[0-9][0-9.eE+-]*|true|false|null)', 1) || '}', '$.v'), 1, 100)
    END AS user_session_guid,
    coalesce(substring(nullif(regexp_extract(payload, '(?:^|&)bizeventname(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100), '#') AS bizeventname,
    api_name, auth_req_status, context_id
  FROM (SELECT *, nullif(regexp_extract(payload, '(?:^|&)tracking_hdr(?:=([^&]*))?(?:&|$)', 1), '') AS th FROM first_copy) e
  WHERE biz_evnt_key = 140 AND component = 'token_service' AND context_id IS NOT NULL AND context_id <> '#'
    AND (contains(api_name, '/v1/oauth2/login') OR contains(api_name, '/v1/oauth2/token'))
),
auth_hist AS (
  SELECT a.* FROM auth_all a, params p
  WHERE a.evnt_dt <= p.d AND a.evnt_dt IN (SELECT evnt_dt FROM open_days)
  QUALIFY row_number() OVER (PARTITION BY a.context_id ORDER BY a.evnt_dt ASC, a.evnt_ts DESC NULLS LAST, a.evnt_key DESC) = 1
),
last_auth AS (SELECT h.* FROM auth_hist h, params p WHERE h.evnt_dt = p.d),
token_all AS (
  SELECT evnt_key, evnt_dt, evnt_ts_epoch + evnt_ts_msecs AS evnt_ts, cust_id,
    coalesce(substring(nullif(regexp_extract(payload, '(?:^|&)user_guid_hdr(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100), '#') AS user_guid,
    coalesce(substring(nullif(regexp_extract(payload, '(?:^|&)user_session_guid_hdr(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100), '#') AS user_session_guid,
    encr_cust_id AS encrypted_customer_id,
    coalesce(context_id, '#') AS context_id, coalesce(api_name, '#') AS api_name,
    coalesce(api_response_code, '#') AS api_response_code, coalesce(int_error_code, '#') AS int_error_code,
    coalesce(int_error_desc, '#') AS int_error_desc, coalesce(ext_error_code, '#') AS ext_error_code,
    coalesce(ext_error_desc, '#') AS ext_error_desc, component, correlation_id
  FROM first_copy
  WHERE biz_evnt_key = 99 AND api_name = 'TOKEN' AND api_response_code IN ('200', '201') AND encr_cust_id <> '#'
),
cust_hist AS (
  SELECT t.evnt_dt, t.context_id, t.cust_id, t.evnt_ts
  FROM token_all t, params p
  WHERE t.context_id <> '#' AND t.evnt_dt <= p.d AND t.evnt_dt IN (SELECT evnt_dt FROM open_days)
    AND EXISTS (SELECT 1 FROM labelled_all l WHERE l.is_exposure AND l.evnt_dt = t.evnt_dt AND l.context_id = t.context_id)
  QUALIFY row_number() OVER (PARTITION BY t.evnt_dt, t.context_id ORDER BY t.evnt_ts DESC NULLS LAST, t.evnt_key DESC) = 1
),
last_feed_all AS (
  SELECT evnt_dt, context_id, feed_name FROM (
    SELECT e.evnt_dt, e.evnt_key, e.context_id, e.feed_name, e.evnt_ts_epoch + e.evnt_ts_msecs AS evnt_ts
    FROM first_copy e
    WHERE e.biz_evnt_key = 23 AND e.state_name IS NOT NULL AND e.state_name <> 'experiment_check'
      AND e.context_id IS NOT NULL AND e.context_id <> '#'
      AND e.context_id NOT IN (SELECT context_id FROM blocked_contexts)
  ) QUALIFY row_number() OVER (PARTITION BY evnt_dt, context_id ORDER BY evnt_ts DESC NULLS LAST, evnt_key DESC) = 1
),
last_feed AS (SELECT l.context_id, l.feed_name FROM last_feed_all l, params p WHERE l.evnt_dt = p.d),
context_fact_all AS (
  SELECT x.evnt_dt, x.context_id, x.user_session_guid, x.test_group, x.is_cookied, f.buyer_ip_country,
    f.browser_type, f.device_type, x.official_conversion_y_n, x.starts, x.prepare_rvw_y_n, x.dones, f.login_status,
    coalesce(f.email_shown, 0) AS email_shown, coalesce(f.email_submit, 0) AS email_submit,
    coalesce(f.email_success, 0) AS email_success, coalesce(f.pwd_shown, 0) AS pwd_shown,
    coalesce(f.pwd_submit, 0) AS pwd_submit, coalesce(f.pwd_success, 0) AS pwd_success,
    coalesce(f.hybrid_shown, 0) AS hybrid_shown, coalesce(f.hybrid_submit, 0) AS hybrid_submit,
    coalesce(f.hybrid_success, 0) AS hybrid_success, coalesce(f.hybrid_pwd_shown, 0) AS hybrid_pwd_shown,
    coalesce(f.hybrid_pwd_submit, 0) AS hybrid_pwd_submit, coalesce(f.hybrid_pwd_success, 0) AS hybrid_pwd_success,
    coalesce(f.hybrid_pwd_change, 0) AS hybrid_pwd_change,
    CAST(CASE WHEN a.auth_req_status = '0' THEN 1 ELSE 0 END AS INTEGER) AS auth_success,
    CAST(CASE WHEN a.bizeventname = 'phone_password_login' THEN 1 ELSE 0 END AS INTEGER) AS phone_login,
    CAST(CASE WHEN lf.feed_name = 'signup_ui' THEN 1 ELSE 0 END AS INTEGER) AS signup,
    CASE WHEN cu.cust_id IS NOT NULL THEN 'Loginable' ELSE 'Non-Loginable' END AS login_flag,
    f.hybrid_email_submit_pub_cred, f.hybrid_pwd_render_pub_cred, f.hybrid_pwd_submit_pub_cred,
    f.regular_email_submit_pub_cred, f.regular_pwd_render_pub_cred, f.regular_pwd_submit_pub_cred, f.last_pub_cred,
    f.login_error, x.exper_name,
    CASE WHEN x.exper_name = 'Hybrid-Uncookied' THEN 'N' ELSE x.subsequent_y_n END AS subsequent_y_n,
    x.country
  FROM exposure_checkout_all x
  LEFT JOIN context_funnel_all f ON f.context_id = x.context_id AND f.evnt_dt = x.evnt_dt
  LEFT JOIN auth_hist a ON a.context_id = x.context_id AND a.evnt_dt = x.evnt_dt
  LEFT JOIN last_feed_all lf ON lf.context_id = x.context_id AND lf.evnt_dt = x.evnt_dt
  LEFT JOIN cust_hist cu ON cu.context_id = x.context_id AND cu.evnt_dt <= x.evnt_dt
),
context_fact AS (SELECT c.* FROM context_fact_all c, params p WHERE c.evnt_dt = p.d),
fact_flags_all AS (
  SELECT *,
    CAST(greatest(email_shown, pwd_shown, hybrid_shown, hybrid_pwd_shown) AS INTEGER) AS r_page_shown,
    CAST(CASE WHEN is_cookied = 'N' THEN greatest(email_shown, email_submit, pwd_shown, pwd_submit) WHEN is_cookied = 'Y' THEN email_shown ELSE 0 END AS INTEGER) AS r_email_shown,
    CAST(CASE WHEN is_cookied = 'N' THEN greatest(email_submit, pwd_shown, pwd_submit) WHEN is_cookied = 'Y' THEN email_submit ELSE 0 END AS INTEGER) AS r_email_submit,
    CAST(greatest(pwd_shown, pwd_submit) AS INTEGER) AS r_pwd_shown,
    CAST(CASE WHEN is_cookied = 'N' THEN greatest(hybrid_shown, hybrid_submit, hybrid_pwd_shown, hybrid_pwd_submit) WHEN is_cookied = 'Y' THEN hybrid_shown ELSE 0 END AS INTEGER) AS r_hybrid_shown,
    CAST(CASE WHEN is_cookied = 'N' THEN greatest(hybrid_submit, hybrid_pwd_shown, hybrid_pwd_submit) WHEN is_cookied = 'Y' THEN hybrid_submit ELSE 0 END AS INTEGER) AS r_hybrid_submit,
    CAST(greatest(hybrid_pwd_shown, hybrid_pwd_submit) AS INTEGER) AS r_hybrid_pwd_shown,
    CAST(CASE WHEN (pwd_submit = 1 AND email_shown + email_submit + pwd_shown = 0)
                OR (hybrid_pwd_submit = 1 AND hybrid_shown + hybrid_submit + hybrid_pwd_shown = 0) THEN 1 ELSE 0 END AS INTEGER) AS r_missing_tracking
  FROM context_fact_all
),
fact_flags AS (SELECT f.* FROM fact_flags_all f, params p WHERE f.evnt_dt = p.d),
daily_segments_all AS (
  SELECT evnt_dt, test_group, is_cookied, login_status,
    CAST(CASE WHEN buyer_ip_country = 'United States' THEN 1 ELSE 0 END AS INTEGER) AS ip_us,
    browser_type, device_type, official_conversion_y_n, starts, prepare_rvw_y_n, dones,
    r_page_shown AS page_shown, r_email_shown AS email_shown, r_email_submit AS email_submit, email_success,
    r_pwd_shown AS pwd_shown, pwd_submit, pwd_success, r_hybrid_shown AS hybrid_shown, r_hybrid_submit AS hybrid_submit,
    hybrid_success, r_hybrid_pwd_shown AS hybrid_pwd_shown, hybrid_pwd_submit, hybrid_pwd_success, hybrid_pwd_change,
    r_missing_tracking AS missing_tracking, auth_success, phone_login, signup, login_flag,
    hybrid_email_submit_pub_cred, hybrid_pwd_render_pub_cred, hybrid_pwd_submit_pub_cred,
    regular_email_submit_pub_cred, regular_pwd_render_pub_cred, regular_pwd_submit_pub_cred, last_pub_cred,
    login_error, CAST(count(DISTINCT context_id) AS BIGINT) AS count_tokens, exper_name, subsequent_y_n, country
  FROM fact_flags_all
  GROUP BY ALL
),
daily_segments AS (SELECT s.* FROM daily_segments_all s, params p WHERE s.evnt_dt = p.d)
