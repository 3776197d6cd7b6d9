WITH per AS (
  SELECT evnt_dt, test_group, context_id,
    max(CASE WHEN official_conversion_y_n = 'Y' THEN 1 ELSE 0 END) AS e,
    max(CASE WHEN official_conversion_y_n = 'Y' AND dones = 1 THEN 1 ELSE 0 END) AS c
  FROM context_fact_all GROUP BY ALL
)
SELECT evnt_dt, test_group, count(*) AS contexts, CAST(sum(e) AS BIGINT) AS eligible, CAST(sum(c) AS BIGINT) AS completed
FROM per GROUP BY ALL
