SELECT * EXCLUDE (likes, comments, shares) FROM @daily_mart_of(fact_user_events)
