SELECT fact_events.*, event_type_code AS event_type FROM fact_events JOIN dim_event_types USING (event_type_sk)
