SELECT * EXCLUDE (dwell, dwells),
    coalesce(@mean(dwell, dwells), 0) AS avg_dwell_seconds,
    coalesce(@rate(clicks, impressions), 0) AS ctr,
    coalesce(@rate(likes + comments + shares + bookmarks, clicks), 0) AS engagement_rate
FROM (
    SELECT event_date AS stat_date, content_sk, @count_of('impression') + @count_of('view') AS impressions,
        @count_of('click') AS clicks, count(DISTINCT user_id) AS unique_users,
        @count_of('view_end') AS view_completions,
        @count_of('like') AS likes, @count_of('comment') AS comments, @count_of('share') AS shares,
        @count_of('bookmark') AS bookmarks, sum(dwell_seconds) AS dwell, count(nullif(dwell_seconds, 0)) AS dwells
    FROM $1
    GROUP BY ALL
)
