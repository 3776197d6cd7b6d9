SELECT * FROM event_log
WHERE evnt_key IS NOT NULL AND evnt_dt IS NOT NULL AND evnt_ts_epoch IS NOT NULL AND biz_evnt_key IS NOT NULL
  AND evnt_dt = CAST(make_timestamp(evnt_ts_epoch * 1000) AS DATE)
QUALIFY row_number() OVER (PARTITION BY evnt_key ORDER BY load_ts) = 1
