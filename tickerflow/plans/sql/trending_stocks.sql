-- Top 20 stocks by mentions in the 30 days before 2023-07-01, with mean tone.
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, stock) AS INTEGER) AS rank, stock, mentions, mean_sentiment
FROM (
    SELECT stock, count(*) AS mentions, avg(sentiment) AS mean_sentiment
    FROM mentions
    WHERE time_published >= TIMESTAMPTZ '2023-06-01 00:00:00+00'
      AND time_published < TIMESTAMPTZ '2023-07-01 00:00:00+00'
    GROUP BY stock
)
QUALIFY row_number() OVER (ORDER BY mentions DESC, stock) <= 20
