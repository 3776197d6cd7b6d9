SELECT evnt_dt, biz_evnt_key, component, count(*) AS events,
  count(DISTINCT CASE WHEN context_id <> '#' THEN context_id END) AS contexts, count(DISTINCT sessn_id) AS sessions
FROM first_copy GROUP BY ALL
