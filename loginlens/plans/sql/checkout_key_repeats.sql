SELECT ec_token_id, ec_cre_dt, count(*) AS row_count, count(*) FILTER (WHERE ec_token_deduped_y_n = 'Y') AS deduped_rows
FROM checkout_report GROUP BY 1, 2 HAVING count(*) > 1
