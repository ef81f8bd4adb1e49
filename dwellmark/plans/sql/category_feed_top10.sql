-- uses: star_events
WITH scores AS (
    SELECT content_sk, @count_of('view') AS views, @count_of('click') AS clicks, @count_of('like') AS likes,
        @count_of('share') AS shares, sum(dwell_seconds) AS dwell, count(nullif(dwell_seconds, 0)) AS dwells,
        (views + 2 * clicks + 3 * likes + 4 * shares)::DOUBLE AS popularity_score
    FROM star_events
    WHERE event_date >= DATE '2026-03-02'
    GROUP BY content_sk
)
SELECT content_category,
    row_number() OVER (PARTITION BY content_category ORDER BY (popularity_score, clicks, views) DESC,
        content_id) AS rank_in_category,
    content_id, content_title, views, clicks, likes, shares, @mean(dwell, dwells) AS avg_dwell_seconds, popularity_score
FROM scores JOIN dim_contents USING (content_sk)
QUALIFY rank_in_category <= 10
ORDER BY content_category, rank_in_category
