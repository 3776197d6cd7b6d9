WITH whole AS (
  SELECT evnt_dt, context_id, evnt_key, evnt_ts_epoch + evnt_ts_msecs AS evnt_ts,
    string_split(nullif(regexp_extract(payload, '(?:^|&)experimentation_experience(?:=([^&]*))?(?:&|$)', 1), ''), ',') AS e,
    string_split(nullif(regexp_extract(payload, '(?:^|&)experimentation_treatment(?:=([^&]*))?(?:&|$)', 1), ''), ',') AS t
  FROM first_copy
  WHERE biz_evnt_key = 37 AND component = 'login_ui' AND context_id <> '#'
),
ids AS (
  SELECT list(CAST(exp_id AS VARCHAR)) FILTER (id_kind = 'experience') AS e,
    list(CAST(exp_id AS VARCHAR)) FILTER (test_group = 'Test') AS test,
    list(CAST(exp_id AS VARCHAR)) FILTER (test_group = 'Control') AS control
  FROM experiment_catalog
),
exact AS (
  SELECT w.evnt_dt, w.context_id,
    CASE WHEN list_has_any(w.t, i.test) THEN 'Test' WHEN list_has_any(w.t, i.control) THEN 'Control' ELSE 'Others' END AS g
  FROM whole w, ids i WHERE list_has_any(w.e, i.e)
  QUALIFY row_number() OVER (PARTITION BY w.evnt_dt, w.context_id ORDER BY w.evnt_ts ASC NULLS FIRST, w.evnt_key ASC) = 1
)
SELECT c.evnt_dt, coalesce(r.test_group, 'none') AS reported_group, coalesce(x.g, 'none') AS exact_group, count(*) AS contexts
FROM (SELECT DISTINCT evnt_dt, context_id FROM login_all) c
LEFT JOIN exposure_all r ON r.evnt_dt = c.evnt_dt AND r.context_id = c.context_id
LEFT JOIN exact x ON x.evnt_dt = c.evnt_dt AND x.context_id = c.context_id
GROUP BY 1, 2, 3
