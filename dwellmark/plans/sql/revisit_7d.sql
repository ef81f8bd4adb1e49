SELECT * FROM @revisits_of(fact_user_events) ORDER BY base_date
