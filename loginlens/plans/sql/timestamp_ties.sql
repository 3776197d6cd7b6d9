SELECT context_id, evnt_ts, count(DISTINCT evnt_key) AS tied_events, min(evnt_key) AS min_evnt_key, max(evnt_key) AS max_evnt_key
FROM login_ev WHERE evnt_ts IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT evnt_key) >= 2
