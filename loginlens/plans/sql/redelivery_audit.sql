WITH k AS (
  SELECT evnt_dt, biz_evnt_key, evnt_key, count(*) AS n,
    count(DISTINCT (evnt_ts_epoch, evnt_ts_msecs, component, context_id, sessn_id, visitor_id, cust_id, encr_cust_id,
                    buyer_ip_country, is_cookied_user, state_name, transition_name, int_error_code, int_error_desc,
                    ext_error_code, ext_error_desc, api_name, api_response_code, auth_req_status, correlation_id,
                    feed_name, payload)) AS v
  FROM event_log GROUP BY 1, 2, 3
)
SELECT evnt_dt, biz_evnt_key, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS events,
  count(*) FILTER (WHERE n > 1) AS redelivered, count(*) FILTER (WHERE v > 1) AS mismatched
FROM k GROUP BY 1, 2
