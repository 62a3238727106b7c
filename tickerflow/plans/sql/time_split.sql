-- Train up to each stock's latest date minus two calendar months, test after.
SELECT stock, date, cutoff, CASE WHEN date <= cutoff THEN 'train' ELSE 'test' END AS split
FROM (
    SELECT stock, date, CAST(max(date) OVER (PARTITION BY stock) - INTERVAL 2 MONTH AS DATE) AS cutoff
    FROM feature_table_rows
)
