-- One stock's feed mentions: the feed flattening restricted to the ticker named in the most items (ties by ticker).
WITH named AS (
    SELECT DISTINCT item_id, NULLIF(UPPER(TRIM(e.ticker)), '') AS stock
    FROM (SELECT item_id, unnest(ticker_sentiment) AS e FROM feed_items)
),
busiest AS (
    SELECT stock FROM named WHERE stock IS NOT NULL
    GROUP BY stock ORDER BY count(*) DESC, stock LIMIT 1
),
flat AS (
SELECT stock, time_published, sentiment, relevance_score, sentiment_label, article_url, source
FROM (
    SELECT NULLIF(UPPER(TRIM(e.ticker)), '') AS stock,
        COALESCE(TRY_STRPTIME(time_published, '%Y%m%dT%H%M%S'), TRY_STRPTIME(time_published, '%Y%m%dT%H%M')) AS time_published,
        CAST(round(TRY_CAST(e.ticker_sentiment_score AS DECIMAL(38,12)), 5) AS DECIMAL(6,5)) AS sentiment,
        CAST(round(TRY_CAST(e.relevance_score AS DECIMAL(38,12)), 5) AS DECIMAL(6,5)) AS relevance_score,
        e.ticker_sentiment_label AS sentiment_label,
        url AS article_url, source, polled_at, item_id, pos
    FROM (SELECT *, unnest(ticker_sentiment) AS e, generate_subscripts(ticker_sentiment, 1) AS pos FROM feed_items)
)
WHERE stock IS NOT NULL AND time_published IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock, time_published ORDER BY polled_at, item_id, pos) = 1
)
SELECT * FROM flat WHERE stock = (SELECT stock FROM busiest)
