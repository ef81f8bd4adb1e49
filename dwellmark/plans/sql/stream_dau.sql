-- uses: dau
SELECT * FROM dau
