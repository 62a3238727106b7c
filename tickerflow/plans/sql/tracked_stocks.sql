-- Distinct cleaned tickers with their distinct bar days and date range.
SELECT NULLIF(UPPER(TRIM(stock)), '') AS stock, count(DISTINCT date) AS n_bars, min(date) AS first_date, max(date) AS last_date
FROM daily_bars
WHERE NULLIF(UPPER(TRIM(stock)), '') IS NOT NULL
GROUP BY 1
