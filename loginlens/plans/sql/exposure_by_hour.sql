WITH f AS (
  SELECT l.* FROM labelled_all l, params p WHERE l.evnt_dt = p.d AND l.is_exposure
  QUALIFY row_number() OVER (PARTITION BY l.context_id ORDER BY l.evnt_ts ASC NULLS FIRST, l.evnt_key ASC) = 1
)
SELECT test_group, CAST(floor((evnt_ts % 86400000) / 3600000) AS INTEGER) AS hour_utc, count(*) AS contexts
FROM f GROUP BY ALL
