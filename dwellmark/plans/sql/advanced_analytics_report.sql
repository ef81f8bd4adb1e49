-- uses: ctr_daily_feed, dwell_daily_feed, category_feed_top10, user_activity_deciles, churn_7d
WITH revisit_7d AS @revisits_of(fact_events),
dau AS (SELECT event_date, count(DISTINCT user_id) AS dau FROM fact_events GROUP BY ALL)
@long_form(dau, event_date)
UNION ALL @long_form(revisit_7d, base_date)
UNION ALL @long_form(ctr_daily_feed, event_date)
UNION ALL @long_form(dwell_daily_feed, event_date)
UNION ALL @long_form(category_feed_top10, content_id)
UNION ALL @long_form(user_activity_deciles, user_id)
UNION ALL @long_form(churn_7d, base_date)
