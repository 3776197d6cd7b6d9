WITH e AS (
  SELECT * FROM labelled_all WHERE is_exposure
  QUALIFY row_number() OVER (PARTITION BY evnt_dt, context_id ORDER BY evnt_ts ASC NULLS FIRST, evnt_key ASC) = 1
),
start AS (
  SELECT * FROM e WHERE visitor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY evnt_dt, evnt_ts ASC NULLS FIRST, evnt_key) = 1
),
full_week AS (SELECT * FROM start WHERE evnt_dt <= (SELECT max(evnt_dt) FROM event_log) - 7)
SELECT s.test_group, s.exper_name, CAST(k AS INTEGER) AS days_after, count(*) AS visitors,
  count(*) FILTER (EXISTS (SELECT 1 FROM e WHERE e.visitor_id = s.visitor_id AND e.evnt_dt = s.evnt_dt + CAST(k AS INTEGER)
                           AND e.context_id <> s.context_id)) AS returned,
  returned / visitors AS return_rate
FROM full_week s, range(1, 8) t(k) GROUP BY 1, 2, 3
