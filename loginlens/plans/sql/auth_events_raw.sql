SELECT r.evnt_key, r.evnt_dt, r.evnt_ts_epoch + r.evnt_ts_msecs AS evnt_ts,
  coalesce(substring(nullif(regexp_extract(r.payload, '(?:^|&)user_session_guid(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100), '#') AS user_session_guid,
  coalesce(substring(nullif(regexp_extract(r.payload, '(?:^|&)bizeventname(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100), '#') AS bizeventname,
  coalesce(substring(nullif(regexp_extract(r.payload, '(?:^|&)api_name(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100), '#') AS api_name,
  coalesce(substring(nullif(regexp_extract(r.payload, '(?:^|&)auth_req_status(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100), '#') AS auth_req_status,
  coalesce(substring(nullif(regexp_extract(r.payload, '(?:^|&)context_id(?:=([^&]*))?(?:&|$)', 1), ''), 1, 100), '#') AS context_id
FROM auth_log_raw r, params p
WHERE r.evnt_dt = p.d AND r.eap_stream_key = 4 AND r.eap_evnt_key = 37
  AND contains(r.payload, 'component=token_service') AND contains(r.payload, 'auth_req_status')
  AND (contains(r.payload, '/v1/oauth2/login') OR contains(r.payload, '/v1/oauth2/token'))
