-- uses: accepted_requests
SELECT * FROM fact_user_events UNION ALL BY NAME SELECT * FROM accepted_requests
