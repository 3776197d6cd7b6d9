SELECT * FROM checkout_report WHERE ec_token_id IS NOT NULL AND ec_cre_dt IS NOT NULL
