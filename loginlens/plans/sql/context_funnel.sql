SELECT * FROM context_funnel
