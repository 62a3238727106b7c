-- The last forecast put per stock and date beside the first bar on or after that date.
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
)
SELECT f.stock, f.date, f.prediction, b.date AS actual_date, b.close AS actual_close, f.prediction - b.close AS error
FROM forecasts f ASOF LEFT JOIN bars b ON f.stock = b.stock AND f.date <= b.date
