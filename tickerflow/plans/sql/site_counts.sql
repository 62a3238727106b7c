-- Distinct mentions per news site, URL left out of the comparison.
SELECT site, count(*) AS mentions
FROM (
    SELECT DISTINCT
        NULLIF(UPPER(TRIM(stock)), '') AS stock, time_published, sentiment, relevance_score,
        sentiment_label, source,
        coalesce(lower(regexp_extract(article_url, '^https?://([^/]*)', 1)), '') AS site
    FROM news_mentions
)
GROUP BY site
