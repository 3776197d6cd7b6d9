SELECT from_state, from_transition, to_state, to_transition, count(*) AS transitions FROM (
  SELECT lag(state_name, 1, '<start>') OVER w AS from_state, lag(transition_name, 1, '<start>') OVER w AS from_transition,
    state_name AS to_state, transition_name AS to_transition
  FROM login_ev WINDOW w AS (PARTITION BY context_id ORDER BY evnt_ts ASC NULLS FIRST, evnt_key ASC)
) GROUP BY ALL
