WITH c AS (
  SELECT e.test_group, l.login_error, count(DISTINCT l.context_id) AS contexts
  FROM login_ev l JOIN exposure e ON e.context_id = l.context_id
  WHERE l.login_error IS NOT NULL GROUP BY ALL
)
SELECT test_group, login_error, contexts, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY test_group ORDER BY contexts DESC, login_error ASC) AS rnk FROM c
) WHERE rnk <= 5
