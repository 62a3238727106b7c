-- Per stock the 10 most relevant strongly toned articles of the 30 days before 2023-07-01.
SELECT
    stock,
    CAST(row_number() OVER (PARTITION BY stock ORDER BY relevance_score DESC, time_published DESC, article_url) AS INTEGER) AS rank,
    time_published,
    relevance_score,
    sentiment,
    article_url,
    regexp_extract(article_url, '^https?://([^/]*)', 1) AS site,
    replace(regexp_extract(article_url, '[^/]*$'), '-', ' ') AS title
FROM mentions
WHERE time_published >= TIMESTAMPTZ '2023-06-01 00:00:00+00'
  AND time_published < TIMESTAMPTZ '2023-07-01 00:00:00+00'
  AND relevance_score >= 0.3 AND abs(sentiment) >= 0.2
QUALIFY row_number() OVER (PARTITION BY stock ORDER BY relevance_score DESC, time_published DESC, article_url) <= 10
