SELECT * FROM context_fact
