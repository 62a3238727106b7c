-- News days of priced stocks with that day's bar, days without a bar carried from earlier rows.
WITH daily AS (
    SELECT stock, CAST(timezone('UTC', time_published) AS DATE) AS date,
           sum(CASE WHEN sentiment IS NOT NULL AND relevance_score IS NOT NULL THEN sentiment * relevance_score END)
           / NULLIF(sum(CASE WHEN sentiment IS NOT NULL AND relevance_score IS NOT NULL THEN relevance_score END), 0)
           AS sentiment
    FROM mentions
    WHERE stock IN (SELECT stock FROM bars)
    GROUP BY 1, 2
),
joined AS (
    SELECT d.stock, d.date, d.sentiment, b.open, b.high, b.low, b.close, b.adj_close, b.volume,
           b.stock IS NOT NULL AS has_bar
    FROM daily d LEFT JOIN bars b ON b.stock = d.stock AND b.date = d.date
)
SELECT stock, date, sentiment,
    CASE WHEN has_bar THEN open ELSE last_value(open IGNORE NULLS) OVER w END AS open,
    CASE WHEN has_bar THEN high ELSE last_value(high IGNORE NULLS) OVER w END AS high,
    CASE WHEN has_bar THEN low ELSE last_value(low IGNORE NULLS) OVER w END AS low,
    CASE WHEN has_bar THEN close ELSE last_value(close IGNORE NULLS) OVER w END AS close,
    CASE WHEN has_bar THEN adj_close ELSE last_value(adj_close IGNORE NULLS) OVER w END AS adj_close,
    CASE WHEN has_bar THEN volume ELSE last_value(volume IGNORE NULLS) OVER w END AS volume
FROM joined
WINDOW w AS (PARTITION BY stock ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
