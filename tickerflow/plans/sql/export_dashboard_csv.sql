-- The news dashboard as exported to CSV and read back.
WITH counts AS (
    SELECT stock, count(*) AS mentions, avg(sentiment) AS mean_sentiment
    FROM mentions
    WHERE time_published >= TIMESTAMPTZ '2023-06-24 00:00:00+00'
      AND time_published < TIMESTAMPTZ '2023-07-01 00:00:00+00'
    GROUP BY stock
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY mentions DESC, stock) AS INTEGER) AS rank, *
    FROM counts
    QUALIFY row_number() OVER (ORDER BY mentions DESC, stock) <= 20
),
z AS (
    SELECT
        stock,
        arg_max(volume, date) AS last_volume,
        CASE WHEN count(volume) >= 2 AND stddev_samp(CAST(volume AS DOUBLE)) <> 0
             THEN (arg_max(volume, date) - avg(CAST(volume AS DOUBLE))) / stddev_samp(CAST(volume AS DOUBLE))
        END AS zscore,
        CAST(count(volume) AS INTEGER) AS n_days
    FROM bars
    WHERE date >= DATE '2023-06-01' AND date < DATE '2023-07-01' AND volume IS NOT NULL
    GROUP BY stock
)
SELECT r.rank, r.stock, r.mentions, r.mean_sentiment, z.last_volume, z.zscore, z.n_days
FROM ranked r LEFT JOIN z USING (stock)
