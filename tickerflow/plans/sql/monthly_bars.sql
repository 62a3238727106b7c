-- Monthly bars labelled by month end, months ending before 2023-07-01.
SELECT
    stock,
    last_day(date) AS month_end,
    arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open,
    max(high) AS high,
    min(low) AS low,
    arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
    arg_max(adj_close, date) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
    CAST(sum(volume) AS BIGINT) AS volume,
    CAST(count(*) AS INTEGER) AS n_bars
FROM bars
GROUP BY 1, 2
HAVING month_end < DATE '2023-07-01'
