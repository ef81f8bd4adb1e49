-- uses: user_days
SELECT event_date, count(*) FILTER (event_date = first_date) AS new_users,
    count(*) FILTER (event_date > first_date) AS returning_users
FROM user_days
GROUP BY event_date
ORDER BY event_date
