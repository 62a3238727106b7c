-- Trailing 7- and 30-row weighted and 10-row plain tone means over observed news days.
WITH daily AS (
    SELECT
        stock,
        CAST(timezone('UTC', time_published) AS DATE) AS date,
        avg(sentiment) AS mean_sentiment,
        sum(CASE WHEN sentiment IS NOT NULL AND relevance_score IS NOT NULL THEN sentiment * relevance_score END)
            / NULLIF(sum(CASE WHEN sentiment IS NOT NULL AND relevance_score IS NOT NULL THEN relevance_score END), 0)
            AS weighted_sentiment
    FROM mentions
    GROUP BY 1, 2
)
SELECT
    stock,
    date,
    CASE WHEN count(weighted_sentiment) OVER w7 = 7 THEN avg(weighted_sentiment) OVER w7 END AS wsent_7,
    CASE WHEN count(weighted_sentiment) OVER w30 = 30 THEN avg(weighted_sentiment) OVER w30 END AS wsent_30,
    CASE WHEN count(mean_sentiment) OVER w10 = 10 THEN avg(mean_sentiment) OVER w10 END AS sent_10
FROM daily
WINDOW
    w7 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
    w30 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
    w10 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
