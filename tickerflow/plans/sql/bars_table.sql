-- Clean daily bars: one row per (stock, date), NaN and infinities as NULL,
-- highest close then highest volume winning among revisions.
SELECT stock, date, open, high, low, close, adj_close, volume, dividend, split
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY stock, date
        ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                 adj_close DESC NULLS LAST, volume DESC NULLS LAST, dividend DESC NULLS LAST,
                 split DESC NULLS LAST
    ) AS rn
    FROM (
        SELECT
            NULLIF(UPPER(TRIM(stock)), '') AS stock,
            date,
            CASE WHEN isnan(open) OR isinf(open) THEN NULL ELSE open END AS open,
            CASE WHEN isnan(high) OR isinf(high) THEN NULL ELSE high END AS high,
            CASE WHEN isnan(low) OR isinf(low) THEN NULL ELSE low END AS low,
            CASE WHEN isnan(close) OR isinf(close) THEN NULL ELSE close END AS close,
            CASE WHEN isnan(adj_close) OR isinf(adj_close) THEN NULL ELSE adj_close END AS adj_close,
            volume,
            CASE WHEN isnan(dividend) OR isinf(dividend) THEN NULL ELSE dividend END AS dividend,
            CASE WHEN isnan(split) OR isinf(split) THEN NULL ELSE split END AS split
        FROM daily_bars
    )
    WHERE stock IS NOT NULL AND date IS NOT NULL
)
WHERE rn = 1
