SELECT c.context_id, c.pub_cred_type FROM cred4 c, params p WHERE c.evnt_dt = p.d
