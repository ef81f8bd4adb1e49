-- uses: dau
SELECT * FROM dau ORDER BY event_date DESC LIMIT 30
