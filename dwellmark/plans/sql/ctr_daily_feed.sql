-- uses: star_events
SELECT event_date, @count_of('view') AS views, @count_of('click') AS clicks, @rate(clicks, views) AS ctr
FROM star_events
GROUP BY event_date
ORDER BY event_date
