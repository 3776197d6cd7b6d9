WITH t AS (SELECT * FROM token_all WHERE context_id <> '#'),
a AS (SELECT * FROM auth_all QUALIFY row_number() OVER (PARTITION BY context_id ORDER BY evnt_ts DESC NULLS LAST, evnt_key DESC) = 1),
c AS (SELECT * FROM t WHERE cust_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY context_id ORDER BY evnt_ts DESC NULLS LAST, evnt_key DESC) = 1)
SELECT k.context_id, a.evnt_dt AS auth_dt, a.auth_req_status, a.bizeventname, c.evnt_dt AS cust_dt, c.cust_id
FROM (SELECT context_id FROM auth_all UNION SELECT context_id FROM t) k
LEFT JOIN a ON a.context_id = k.context_id LEFT JOIN c ON c.context_id = k.context_id
