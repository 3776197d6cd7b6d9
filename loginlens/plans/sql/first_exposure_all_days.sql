WITH f AS (
  SELECT * FROM labelled_all WHERE is_exposure
  QUALIFY row_number() OVER (PARTITION BY context_id ORDER BY evnt_ts ASC NULLS FIRST, evnt_key ASC) = 1
),
d AS (SELECT context_id, CAST(count(DISTINCT evnt_dt) AS INTEGER) AS days_seen FROM labelled_all WHERE is_exposure GROUP BY 1)
SELECT f.context_id, f.evnt_dt, f.test_group, f.exper_name, f.country, d.days_seen
FROM f JOIN d ON d.context_id = f.context_id
