-- Watched equities over stored and newly landed mentions and bars, with what the landing added.
WITH feed AS (
    SELECT NULLIF(UPPER(TRIM(e.ticker)), '') AS stock,
        COALESCE(TRY_STRPTIME(time_published, '%Y%m%dT%H%M%S'), TRY_STRPTIME(time_published, '%Y%m%dT%H%M')) AS published,
        CAST(round(TRY_CAST(e.ticker_sentiment_score AS DECIMAL(38,12)), 5) AS DECIMAL(6,5)) AS sentiment,
        polled_at, item_id, pos
    FROM (SELECT *, unnest(ticker_sentiment) AS e, generate_subscripts(ticker_sentiment, 1) AS pos FROM feed_items)
),
new_news AS (
    SELECT stock, timezone('UTC', published) AS time_published, CAST(sentiment AS DOUBLE) AS sentiment
    FROM feed f
    WHERE stock IS NOT NULL AND published IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM mentions m WHERE m.stock = f.stock AND m.time_published = timezone('UTC', f.published))
    QUALIFY row_number() OVER (PARTITION BY stock, published ORDER BY polled_at, item_id, pos) = 1
),
new_bars AS (
    SELECT stock, date, volume FROM payload_bars p
    WHERE stock IS NOT NULL AND date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.stock = p.stock AND b.date = p.date)
    QUALIFY row_number() OVER (PARTITION BY stock, date ORDER BY fetched_at DESC, payload_id DESC) = 1
),
watched AS (
    SELECT stock, count(*) AS mentions, avg(sentiment) AS mean_sentiment,
        CAST(row_number() OVER (ORDER BY count(*) DESC, stock) AS INTEGER) AS rank
    FROM (SELECT stock, time_published, sentiment FROM mentions UNION ALL SELECT * FROM new_news)
    WHERE time_published >= TIMESTAMPTZ '2023-06-01 00:00:00+00'
      AND time_published < TIMESTAMPTZ '2023-07-01 00:00:00+00'
      AND lower(stock) NOT LIKE '%crypto%' AND lower(stock) NOT LIKE '%forex%'
    GROUP BY stock
),
history AS (
    SELECT stock, date, volume FROM (SELECT stock, date, volume FROM bars UNION ALL SELECT * FROM new_bars)
    WHERE date < DATE '2023-07-01'
),
volumes AS (
    SELECT stock, (arg_max(volume, date) - avg(volume)) / NULLIF(stddev_samp(volume), 0) AS zscore
    FROM history WHERE date >= DATE '2023-06-01' AND volume IS NOT NULL GROUP BY stock
)
SELECT rank, stock, mentions, mean_sentiment,
    (SELECT count(*) FROM new_news n WHERE n.stock = w.stock) AS added_mentions,
    (SELECT count(*) FROM new_bars n WHERE n.stock = w.stock) AS added_bars,
    (SELECT max(date) FROM history h WHERE h.stock = w.stock) AS last_date,
    zscore
FROM watched w LEFT JOIN volumes USING (stock)
WHERE rank <= 1000
