SELECT evnt_key, evnt_dt, evnt_ts, user_session_guid, bizeventname, api_name, auth_req_status, context_id FROM last_auth
