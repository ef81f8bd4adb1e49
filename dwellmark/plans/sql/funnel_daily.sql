SELECT event_date, @count_of('impression') AS impression_cnt, @count_of('click') AS click_cnt,
    @count_of('view_end') AS view_end_cnt,
    @rate(click_cnt, impression_cnt) AS click_rate, @rate(view_end_cnt, click_cnt) AS completion_rate
FROM fact_user_events
GROUP BY event_date
ORDER BY event_date
