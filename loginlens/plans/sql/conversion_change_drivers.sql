WITH ranked AS (SELECT evnt_dt, row_number() OVER (ORDER BY evnt_dt DESC) AS k FROM (SELECT DISTINCT evnt_dt FROM daily_segments_all)),
seg AS (
  SELECT s.*, CASE WHEN k <= 7 THEN 1 ELSE 0 END AS p FROM daily_segments_all s JOIN ranked r ON r.evnt_dt = s.evnt_dt
  WHERE k <= 14 AND official_conversion_y_n = 'Y'
),
long AS (
  SELECT 'test_group' AS dimension, test_group AS value, p, count_tokens AS c, dones FROM seg
  UNION ALL SELECT 'exper_name', exper_name, p, count_tokens, dones FROM seg
  UNION ALL SELECT 'country', country, p, count_tokens, dones FROM seg
  UNION ALL SELECT 'is_cookied', is_cookied, p, count_tokens, dones FROM seg
  UNION ALL SELECT 'browser_type', browser_type, p, count_tokens, dones FROM seg
  UNION ALL SELECT 'device_type', device_type, p, count_tokens, dones FROM seg
  UNION ALL SELECT 'last_pub_cred', last_pub_cred, p, count_tokens, dones FROM seg
),
per AS (
  SELECT dimension, value, CAST(coalesce(sum(c) FILTER (p = 0), 0) AS BIGINT) AS n0,
    CAST(coalesce(sum(c) FILTER (p = 0 AND dones = 1), 0) AS BIGINT) AS x0,
    CAST(coalesce(sum(c) FILTER (p = 1), 0) AS BIGINT) AS n1,
    CAST(coalesce(sum(c) FILTER (p = 1 AND dones = 1), 0) AS BIGINT) AS x1
  FROM long GROUP BY 1, 2
),
tot AS (
  SELECT sum(count_tokens) FILTER (p = 0) AS a0, sum(count_tokens) FILTER (p = 1) AS a1,
    coalesce(sum(count_tokens) FILTER (p = 0 AND dones = 1), 0) / sum(count_tokens) FILTER (p = 0) AS r FROM seg
)
SELECT dimension, value, n0, x0, n1, x1,
  (n1 / a1 - n0 / a0) * (CASE WHEN n0 = 0 THEN r ELSE x0 / n0 END - r) AS mix_effect,
  CASE WHEN a0 IS NULL OR a1 IS NULL THEN NULL WHEN n1 = 0 THEN 0
       ELSE n1 / a1 * (x1 / n1 - CASE WHEN n0 = 0 THEN r ELSE x0 / n0 END) END AS rate_effect
FROM per, tot
