-- Watched equities at a low or high of June 2023, with the signal their tone gives.
WITH watched AS (
    SELECT stock, count(*) AS mentions, avg(sentiment) AS mean_sentiment
    FROM mentions
    WHERE time_published >= TIMESTAMPTZ '2023-06-01 00:00:00+00'
      AND time_published < TIMESTAMPTZ '2023-07-01 00:00:00+00'
      AND lower(stock) NOT LIKE '%crypto%' AND lower(stock) NOT LIKE '%forex%'
    GROUP BY stock
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, stock) <= 1000
),
prices AS (
    SELECT stock, max(date) AS last_date, arg_max(adj_close, date) AS adj_close,
        min(adj_close) AS month_low, max(adj_close) AS month_high
    FROM bars
    WHERE date >= DATE '2023-06-01' AND date < DATE '2023-07-01' AND adj_close IS NOT NULL
    GROUP BY stock
)
SELECT stock, mentions, mean_sentiment, last_date, adj_close, month_low, month_high,
    CASE WHEN adj_close = month_low AND mean_sentiment > 0 THEN 'buy'
         WHEN adj_close = month_high AND mean_sentiment < 0 THEN 'short' ELSE 'none' END AS signal
FROM watched JOIN prices USING (stock)
