-- uses: typed_raw_events, raw_event_outcomes
SELECT typed.* EXCLUDE (line_no, load_ts), date_trunc('month', event_date)::DATE AS event_month,
    typed.load_ts AS created_at
FROM typed_raw_events typed JOIN raw_event_outcomes USING (line_no)
WHERE outcome = 'inserted'
