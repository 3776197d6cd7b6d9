WITH ev AS (
  SELECT evnt_key, evnt_dt, biz_evnt_key, context_id, sessn_id, evnt_ts_epoch + coalesce(evnt_ts_msecs, 0) AS t,
    context_id IS NULL OR context_id = '#' AS orphan
  FROM first_copy
),
d AS (SELECT * FROM ev WHERE NOT orphan AND sessn_id <> '#' AND context_id NOT IN (SELECT context_id FROM blocked_contexts)),
b AS (
  SELECT o.evnt_key, arg_max(d.context_id, (d.t, d.evnt_key)) AS c, max(d.t) AS t
  FROM ev o JOIN d ON d.sessn_id = o.sessn_id AND d.t <= o.t WHERE o.orphan GROUP BY 1
),
a AS (SELECT sessn_id, arg_min(context_id, (t, evnt_key)) AS c, min(t) AS t FROM d GROUP BY 1)
SELECT o.evnt_key, o.evnt_dt, o.biz_evnt_key, coalesce(b.c, a.c) AS found_context_id,
  CAST(coalesce(b.t, a.t) - o.t AS BIGINT) AS gap_millis
FROM ev o LEFT JOIN b ON b.evnt_key = o.evnt_key LEFT JOIN a ON a.sessn_id = o.sessn_id
WHERE o.orphan
