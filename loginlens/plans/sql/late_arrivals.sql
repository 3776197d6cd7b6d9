SELECT evnt_dt, biz_evnt_key, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(load_ts) >= epoch_us(CAST(evnt_dt + 1 AS TIMESTAMP))) AS late_events,
  max((epoch_us(load_ts) / 1000.0 - evnt_ts_epoch) / 3600000.0) AS max_delay_hours
FROM first_copy GROUP BY 1, 2
