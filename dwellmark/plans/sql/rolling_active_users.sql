-- uses: calendar, user_days
SELECT calendar.event_date,
    count(DISTINCT user_id) FILTER (calendar.event_date = active.event_date) AS dau,
    count(DISTINCT user_id) FILTER (calendar.event_date - active.event_date < 7) AS wau,
    count(DISTINCT user_id) AS mau,
    @rate(dau, mau) AS stickiness
FROM calendar LEFT JOIN user_days active ON calendar.event_date - active.event_date BETWEEN 0 AND 29
GROUP BY calendar.event_date
ORDER BY calendar.event_date
