SELECT * FROM last_feed
