WITH ev AS (
  SELECT l.context_id, l.evnt_key,
    EXISTS (SELECT 1 FROM experiment_catalog c WHERE c.id_kind = 'treatment' AND c.test_group = 'Test'
            AND contains(l.experimentation_treatment, CAST(c.exp_id AS VARCHAR))) AS t,
    EXISTS (SELECT 1 FROM experiment_catalog c WHERE c.id_kind = 'treatment' AND c.test_group = 'Control'
            AND contains(l.experimentation_treatment, CAST(c.exp_id AS VARCHAR))) AS c
  FROM login_ev l
),
per AS (
  SELECT context_id, count(DISTINCT CASE WHEN t THEN evnt_key END) AS test_events,
    count(DISTINCT CASE WHEN c THEN evnt_key END) AS control_events
  FROM ev GROUP BY 1
)
SELECT p.context_id, p.test_events, p.control_events, e.test_group AS assigned_group
FROM per p LEFT JOIN exposure e ON e.context_id = p.context_id
WHERE p.test_events > 0 AND p.control_events > 0
