SELECT evnt_dt, context_id, test_group, r_missing_tracking AS missing_tracking FROM fact_flags
