SELECT max(ec_cre_dt) AS rpt_dt, max(ec_cre_dt) - 1 AS day_d FROM checkout_report
