SELECT click.event_id AS click_id, click.event_ts AS click_ts, shown.event_id AS impression_id,
    shown.event_ts AS impression_ts, shown.referrer
FROM (SELECT * FROM fact_user_events WHERE event_type = 'click') click
LEFT JOIN (SELECT * FROM fact_user_events WHERE event_type = 'impression') shown
    ON shown.user_id = click.user_id AND shown.session_id = click.session_id AND shown.content_id = click.content_id
    AND shown.event_ts BETWEEN click.event_ts - INTERVAL 30 MINUTE AND click.event_ts
QUALIFY row_number() OVER (PARTITION BY click.event_id ORDER BY shown.event_ts DESC, shown.event_id) = 1
