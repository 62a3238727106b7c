-- The lagged training table: today's open and close, the previous bar's other values.
SELECT * FROM (
    SELECT stock, date, open, close AS target,
        lag(adj_close) OVER w AS prev_adj_close,
        lag(volume) OVER w AS prev_volume,
        lag(ma_30) OVER w AS prev_ma_30,
        lag(ma_200) OVER w AS prev_ma_200,
        lag(high_52w) OVER w AS prev_high_52w,
        lag(low_52w) OVER w AS prev_low_52w,
        lag(earnings_reported_eps) OVER w AS prev_earnings_reported_eps,
        lag(sentiment) OVER w AS prev_sentiment,
        lag(wsent_7) OVER w AS prev_wsent_7,
        lag(wsent_30) OVER w AS prev_wsent_30,
        row_number() OVER w AS rn
    FROM feature_rows
    WINDOW w AS (PARTITION BY stock ORDER BY date)
)
WHERE rn > 1
