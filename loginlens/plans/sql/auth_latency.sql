WITH s AS (
  SELECT l.context_id,
    min(CASE WHEN l.state_name = 'begin_hybrid_pwd' AND (l.transition_name IN ('process_hybrid_pwd', 'process_hybrid_pwd_ot') OR l.su) THEN l.evnt_ts END) AS c,
    min(CASE WHEN l.state_name IN ('begin_pwd', 'begin_phone_pwd') AND (l.transition_name IN ('process_pwd', 'process_pwd_ot', 'process_phone_pwd') OR l.su) THEN l.evnt_ts END) AS r
  FROM funnel_ev l WHERE l.context_id IN (SELECT context_id FROM exposure) GROUP BY 1
),
p AS (
  SELECT context_id, CASE WHEN r IS NULL OR c <= r THEN 'combined' ELSE 'regular' END AS flow, least(c, r) AS submit_ts
  FROM s WHERE c IS NOT NULL OR r IS NOT NULL
),
a AS (
  SELECT p.context_id, min(x.evnt_ts) AS auth_ts
  FROM p JOIN auth_all x ON x.context_id = p.context_id, params d
  WHERE x.evnt_dt = d.d AND x.evnt_ts IS NOT NULL AND x.evnt_ts >= p.submit_ts GROUP BY 1
)
SELECT p.context_id, e.test_group, p.flow, p.submit_ts, a.auth_ts, a.auth_ts - p.submit_ts AS latency_ms
FROM p JOIN a ON a.context_id = p.context_id JOIN exposure e ON e.context_id = p.context_id
