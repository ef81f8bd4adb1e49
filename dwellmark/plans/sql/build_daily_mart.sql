@daily_mart_of(fact_user_events)
