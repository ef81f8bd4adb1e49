SELECT base_date, base_users, revisited_users_7d, @rate(revisited_users_7d, base_users) AS revisit_rate_7d
FROM (
    SELECT event_date AS base_date, count(*) AS base_users, count(*) FILTER (EXISTS (
        SELECT 1 FROM (SELECT DISTINCT user_id, event_date FROM $1) later
        WHERE later.user_id = base.user_id AND later.event_date - base.event_date BETWEEN 1 AND 7
    )) AS revisited_users_7d
    FROM (SELECT DISTINCT user_id, event_date FROM $1) base
    GROUP BY event_date
)
