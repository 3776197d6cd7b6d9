WITH c AS (
  SELECT ec_token_id AS context_id, count(*) AS n FROM checkout_report, params p WHERE ec_cre_dt = p.d GROUP BY 1
),
x AS (SELECT e.test_group, c.n FROM exposure e LEFT JOIN c ON c.context_id = e.context_id)
SELECT test_group, count(*) AS exposed, count(*) FILTER (WHERE n = 1) AS matched,
  count(*) FILTER (WHERE n >= 2) AS repeated, count(*) FILTER (WHERE n IS NULL) AS missing
FROM x GROUP BY 1
UNION ALL
SELECT NULL, 0, 0, 0, count(*) FROM c WHERE context_id NOT IN (SELECT context_id FROM exposure)
