WITH once AS (
  SELECT context_id, arg_min({'g': test_group, 'e': exper_name, 'c': country}, evnt_dt) AS l,
    max(CASE WHEN official_conversion_y_n = 'Y' THEN 1 ELSE 0 END) AS n,
    max(CASE WHEN official_conversion_y_n = 'Y' AND dones = 1 THEN 1 ELSE 0 END) AS x
  FROM context_fact_all GROUP BY 1
),
market AS (
  SELECT l.e AS exper_name, l.c AS country,
    sum(n) FILTER (l.g = 'Test') AS nt, sum(x) FILTER (l.g = 'Test') AS xt,
    sum(n) FILTER (l.g = 'Control') AS nc, sum(x) FILTER (l.g = 'Control') AS xc
  FROM once GROUP BY ALL HAVING nt > 0 AND nc > 0
),
weighed AS (
  SELECT *, nt * nc / (nt + nc) AS w, xt / nt - xc / nc AS diff,
    xt / nt * (1 - xt / nt) / nt + xc / nc * (1 - xc / nc) / nc AS v FROM market
),
pooled AS (
  SELECT exper_name, CAST(sum(nt) AS BIGINT) AS n_t, CAST(sum(xt) AS BIGINT) AS x_t, CAST(sum(nc) AS BIGINT) AS n_c,
    CAST(sum(xc) AS BIGINT) AS x_c, sum(w * diff) / sum(w) AS lift, sqrt(sum(w * w * v)) / sum(w) AS se
  FROM weighed GROUP BY 1
)
SELECT *, lift - 1.96::DOUBLE * se AS ci_low, lift + 1.96::DOUBLE * se AS ci_high FROM pooled
