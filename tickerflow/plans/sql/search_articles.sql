-- English articles of 2023-03-15 (UTC) mentioning "earnings" in title or description.
SELECT article_id, published_at, source, title, url
FROM articles
WHERE language = 'en' AND CAST(published_at AS DATE) = DATE '2023-03-15'
  AND (contains(lower(title), 'earnings') OR COALESCE(contains(lower(description), 'earnings'), false))
