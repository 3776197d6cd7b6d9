SELECT c.evnt_dt, c.context_id, c.cust_id, c.evnt_ts FROM cust_hist c, params p WHERE c.evnt_dt = p.d
