SELECT evnt_dt, evnt_key, evnt_ts, buyer_ip_country, component, browser_type, device_type, user_session_guid,
  visitor_id, cust_id, buyer_id, context_id, is_cookied_user, is_cookied, login_status, state_name, transition_name,
  ul_process_state, int_error_code, int_error_desc, experimentation_experience, experimentation_treatment,
  pub_cred_type, login_error
FROM login_ev
