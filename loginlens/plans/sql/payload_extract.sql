SELECT evnt_key, biz_evnt_key,
  substring(nullif(regexp_extract(payload, '(?:^|&)browser_type(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS browser_type,
  substring(nullif(regexp_extract(payload, '(?:^|&)device_type(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS device_type,
  substring(nullif(regexp_extract(payload, '(?:^|&)buyer_id(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS buyer_id,
  substring(nullif(regexp_extract(payload, '(?:^|&)is_cookied(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS is_cookied,
  substring(nullif(regexp_extract(payload, '(?:^|&)login_status(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS login_status,
  substring(nullif(regexp_extract(payload, '(?:^|&)ul_process_state(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS ul_process_state,
  substring(nullif(regexp_extract(payload, '(?:^|&)experimentation_experience(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS experimentation_experience,
  substring(nullif(regexp_extract(payload, '(?:^|&)experimentation_treatment(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS experimentation_treatment,
  substring(nullif(regexp_extract(payload, '(?:^|&)pub_cred_type(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS pub_cred_type,
  substring(nullif(regexp_extract(payload, '(?:^|&)login_error(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS login_error,
  substring(nullif(regexp_extract(payload, '(?:^|&)tracking_hdr(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS tracking_hdr,
  substring(nullif(regexp_extract(payload, '(?:^|&)bizeventname(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS bizeventname,
  substring(nullif(regexp_extract(payload, '(?:^|&)user_guid_hdr(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS user_guid_hdr,
  substring(nullif(regexp_extract(payload, '(?:^|&)user_session_guid_hdr(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100) AS user_session_guid_hdr
FROM (SELECT e.evnt_key, e.biz_evnt_key, e.payload FROM first_copy e, params p WHERE e.evnt_dt = p.d)
