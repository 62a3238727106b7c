-- Stored mention rows and distinct article URLs per cleaned ticker.
SELECT NULLIF(UPPER(TRIM(stock)), '') AS stock, count(*) AS mentions, count(DISTINCT article_url) AS distinct_articles
FROM news_mentions
WHERE NULLIF(UPPER(TRIM(stock)), '') IS NOT NULL
GROUP BY 1
