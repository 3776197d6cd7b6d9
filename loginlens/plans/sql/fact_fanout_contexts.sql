WITH f AS (SELECT context_id, count(*) AS fact_rows FROM context_fact GROUP BY 1 HAVING count(*) > 1)
SELECT f.context_id, f.fact_rows,
  (SELECT count(*) FROM checkout_report c, params p WHERE c.ec_token_id = f.context_id AND c.ec_cre_dt = p.d) AS checkout_rows,
  (SELECT count(DISTINCT h.evnt_dt) FROM cust_hist h WHERE h.context_id = f.context_id) AS customer_days
FROM f
