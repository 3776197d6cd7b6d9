SELECT * FROM funnel_flags
