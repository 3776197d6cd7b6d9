SELECT a.evnt_key, a.evnt_dt, a.evnt_ts, a.user_session_guid, a.bizeventname, a.api_name, a.auth_req_status, a.context_id
FROM auth_all a, params p WHERE a.evnt_dt = p.d
