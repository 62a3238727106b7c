-- Per stock: trades on forecast rises, their profit, and the profit of holding over the same bars.
WITH forecasts AS (
    SELECT stock, date, prediction
    FROM (
        SELECT item_id,
            NULLIF(UPPER(TRIM(json_extract_string(item, '$.Stock.S'))), '') AS stock,
            CAST(TRY_STRPTIME(json_extract_string(item, '$.Date.S'), '%Y-%m-%d') AS DATE) AS date,
            TRY_CAST(json_extract_string(item, '$.Close.N') AS DOUBLE) AS prediction
        FROM item_exports WHERE store = 'StockPredictions'
    )
    WHERE stock IS NOT NULL AND date IS NOT NULL AND isfinite(prediction)
    QUALIFY row_number() OVER (PARTITION BY stock, date ORDER BY item_id DESC) = 1
),
b AS (
    SELECT *, lag(close) OVER w AS prev_close, lag(adj_close) OVER w AS prev_adj FROM bars
    WINDOW w AS (PARTITION BY stock ORDER BY date)
),
counted AS (
    SELECT f.stock, f.prediction > b.prev_close AS trade, b.adj_close / b.prev_adj AS growth
    FROM forecasts f ASOF JOIN b ON f.stock = b.stock AND f.date <= b.date
    WHERE b.close IS NOT NULL AND b.prev_close IS NOT NULL AND b.adj_close > 0 AND b.prev_adj > 0
    QUALIFY row_number() OVER (PARTITION BY f.stock, b.date ORDER BY f.date DESC) = 1
)
SELECT stock, count(*) AS forecasts, count(*) FILTER (trade) AS trades,
    avg(CASE WHEN growth > 1 THEN 1.0 ELSE 0.0 END) FILTER (trade) AS win_rate,
    COALESCE(product(growth) FILTER (trade), 1) - 1 AS profit, product(growth) - 1 AS hold_profit
FROM counted GROUP BY stock
