-- uses: dau, ctr_daily, top_content_by_viewers, category_engagement, dwell_by_content_type
-- uses: funnel_daily, new_vs_returning, referrer_ctr, cohort_d1_retention, content_ranking
@long_form(dau, event_date)
UNION ALL @long_form(ctr_daily, event_date)
UNION ALL @long_form(top_content_by_viewers, content_id)
UNION ALL @long_form(category_engagement, content_category)
UNION ALL @long_form(dwell_by_content_type, content_type)
UNION ALL @long_form(funnel_daily, event_date)
UNION ALL @long_form(new_vs_returning, event_date)
UNION ALL @long_form(referrer_ctr, referrer)
UNION ALL @long_form(cohort_d1_retention, cohort_week)
UNION ALL @long_form(content_ranking, content_id)
