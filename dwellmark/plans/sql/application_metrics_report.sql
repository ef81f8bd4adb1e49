-- uses: dau, ctr_daily, dwell_daily, revisit_7d, category_top5, category_slim_top5
@long_form(dau, event_date)
UNION ALL @long_form(ctr_daily, event_date)
UNION ALL @long_form(dwell_daily, event_date)
UNION ALL @long_form(revisit_7d, base_date)
UNION ALL @long_form(category_top5, content_id)
UNION ALL @long_form(category_slim_top5, content_id)
