SELECT t.* FROM token_all t, params p WHERE t.evnt_dt = p.d
