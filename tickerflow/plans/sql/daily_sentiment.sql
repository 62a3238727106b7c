-- Mean and relevance-weighted tone per stock and UTC day.
SELECT
    stock,
    CAST(timezone('UTC', time_published) AS DATE) AS date,
    count(*) AS n,
    avg(sentiment) AS mean_sentiment,
    sum(CASE WHEN sentiment IS NOT NULL AND relevance_score IS NOT NULL THEN sentiment * relevance_score END)
        / NULLIF(sum(CASE WHEN sentiment IS NOT NULL AND relevance_score IS NOT NULL THEN relevance_score END), 0)
        AS weighted_sentiment
FROM mentions
GROUP BY 1, 2
