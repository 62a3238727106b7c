-- Per article (first poll per url): overall row at position 0, then one row per ticker entry.
WITH a AS (
    SELECT *, COALESCE(TRY_STRPTIME(time_published, '%Y%m%dT%H%M%S'),
                       TRY_STRPTIME(time_published, '%Y%m%dT%H%M')) AS ts
    FROM feed_items
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY polled_at, item_id) = 1
),
e AS (
    SELECT url, ts, source, unnest(ticker_sentiment) AS e, generate_subscripts(ticker_sentiment, 1) AS pos FROM a
),
r AS (
    SELECT url, 0 AS position, NULL::VARCHAR AS ticker, TRY_CAST(overall_sentiment_score AS DOUBLE) AS score,
           NULL::DOUBLE AS relevance, ts AS time_published, source FROM a
    UNION ALL
    SELECT url, pos, UPPER(TRIM(e.ticker)), TRY_CAST(e.ticker_sentiment_score AS DOUBLE),
           TRY_CAST(e.relevance_score AS DOUBLE), ts, source FROM e
)
SELECT url, CAST(position AS INTEGER) AS position, ticker,
    CASE WHEN isnan(score) OR isinf(score) THEN NULL ELSE score END AS score,
    CASE WHEN isnan(relevance) OR isinf(relevance) THEN NULL ELSE relevance END AS relevance,
    time_published, source
FROM r
