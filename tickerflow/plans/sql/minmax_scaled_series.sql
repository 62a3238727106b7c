-- Close and tone scaled to [-1, 1] per stock, then a 7-row trailing mean.
WITH npd AS (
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
    SELECT d.stock, d.date, d.sentiment, b.open, b.high, b.low, b.close, b.adj_close, b.volume
    FROM daily d LEFT JOIN bars b ON b.stock = d.stock AND b.date = d.date
)
SELECT stock, date, sentiment,
    last_value(open IGNORE NULLS) OVER w AS open,
    last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low,
    last_value(close IGNORE NULLS) OVER w AS close,
    last_value(adj_close IGNORE NULLS) OVER w AS adj_close,
    last_value(volume IGNORE NULLS) OVER w AS volume
FROM joined
WINDOW w AS (PARTITION BY stock ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
scaled AS (
    SELECT stock, date,
        CASE WHEN max(close) OVER s <> min(close) OVER s
             THEN 2 * (close - min(close) OVER s) / (max(close) OVER s - min(close) OVER s) - 1 END AS scaled_close,
        CASE WHEN max(sentiment) OVER s <> min(sentiment) OVER s
             THEN 2 * (sentiment - min(sentiment) OVER s) / (max(sentiment) OVER s - min(sentiment) OVER s) - 1 END AS scaled_sentiment
    FROM npd
    WINDOW s AS (PARTITION BY stock)
)
SELECT stock, date, scaled_close, scaled_sentiment,
    CASE WHEN count(scaled_close) OVER w = 7 THEN avg(scaled_close) OVER w END AS smooth_close,
    CASE WHEN count(scaled_sentiment) OVER w = 7 THEN avg(scaled_sentiment) OVER w END AS smooth_sentiment
FROM scaled
WINDOW w AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
