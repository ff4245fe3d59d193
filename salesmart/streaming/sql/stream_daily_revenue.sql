-- uses: daily_revenue
SELECT * FROM daily_revenue
