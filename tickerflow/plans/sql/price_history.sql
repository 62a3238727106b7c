-- Bars of the ten stocks with most bars, in the three calendar months before 2023-07-01.
WITH busiest AS (
    SELECT stock FROM (SELECT stock, count(*) AS n FROM bars GROUP BY stock)
    ORDER BY n DESC, stock LIMIT 10
)
SELECT stock, date, open, high, low, close, adj_close, volume
FROM bars
WHERE stock IN (SELECT stock FROM busiest)
  AND date >= DATE '2023-04-01' AND date < DATE '2023-07-01'
