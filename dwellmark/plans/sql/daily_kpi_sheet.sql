-- uses: calendar, dau, new_vs_returning, ctr_daily, funnel_daily, dwell_daily, revisit_7d
SELECT event_date, coalesce(dau.dau, 0) AS dau, coalesce(new_users, 0) AS new_users,
    coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
    ctr, completion_rate, avg_dwell_seconds, revisit_rate_7d
FROM calendar
LEFT JOIN dau USING (event_date)
LEFT JOIN new_vs_returning USING (event_date)
LEFT JOIN ctr_daily USING (event_date)
LEFT JOIN funnel_daily USING (event_date)
LEFT JOIN dwell_daily USING (event_date)
LEFT JOIN revisit_7d ON base_date = event_date
ORDER BY event_date
