-- The typed mentions table: one row per (stock, time_published), lowest ingest_seq winning.
SELECT stock, time_published, sentiment, relevance_score, sentiment_label, article_url, source, ingest_seq
FROM (
    SELECT
        NULLIF(UPPER(TRIM(stock)), '') AS stock,
        time_published,
        CAST(sentiment AS DOUBLE) AS sentiment,
        CAST(relevance_score AS DOUBLE) AS relevance_score,
        CASE sentiment_label
            WHEN 'Somewhat_Bullish' THEN 'Somewhat-Bullish'
            WHEN 'Somewhat_Bearish' THEN 'Somewhat-Bearish'
            ELSE sentiment_label
        END AS sentiment_label,
        article_url,
        source,
        ingest_seq,
        row_number() OVER (
            PARTITION BY NULLIF(UPPER(TRIM(stock)), ''), time_published ORDER BY ingest_seq
        ) AS rn
    FROM news_mentions
    WHERE NULLIF(UPPER(TRIM(stock)), '') IS NOT NULL
)
WHERE rn = 1
