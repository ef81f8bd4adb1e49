-- uses: new_vs_returning, revisit_7d
SELECT event_date, new_users, returning_users, revisited_users_7d FROM new_vs_returning
JOIN revisit_7d ON base_date = event_date
