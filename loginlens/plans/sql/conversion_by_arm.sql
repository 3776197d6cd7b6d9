WITH per AS (
  SELECT test_group, exper_name, country, context_id,
    max(CASE WHEN official_conversion_y_n = 'Y' THEN 1 ELSE 0 END) AS e,
    max(CASE WHEN official_conversion_y_n = 'Y' AND dones = 1 THEN 1 ELSE 0 END) AS c
  FROM context_fact GROUP BY ALL
)
SELECT test_group, exper_name, country, count(*) AS contexts, CAST(sum(e) AS BIGINT) AS eligible,
  CAST(sum(c) AS BIGINT) AS completed, CASE WHEN sum(e) > 0 THEN sum(c) / sum(e) END AS conversion_rate
FROM per GROUP BY ALL
