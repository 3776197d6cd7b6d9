SELECT evnt_dt, context_id, is_cookied, r_page_shown AS page_shown, r_email_shown AS email_shown,
  r_email_submit AS email_submit, r_pwd_shown AS pwd_shown, r_hybrid_shown AS hybrid_shown,
  r_hybrid_submit AS hybrid_submit, r_hybrid_pwd_shown AS hybrid_pwd_shown
FROM fact_flags
