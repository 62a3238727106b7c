-- English articles, one per title, ranked by BM25 for the word "profit" and the phrase "stock price".
WITH distinct_titles AS (
  SELECT article_id, title, url,
         regexp_extract_all(lower(title || ' ' || coalesce(description, '')), '[\p{L}\p{N}]+') AS words
  FROM wire_articles
  WHERE language = 'en'
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY article_id) = 1
), found AS (
  SELECT *, len(words) AS length,
         len(list_filter(words, lambda w: w = 'profit')) AS f1,
         len(list_filter(range(1, len(words)), lambda i: words[i] = 'stock' AND words[i + 1] = 'price')) AS f2
  FROM distinct_titles
), totals AS (
  SELECT count(*) AS n, avg(length) AS a,
         count(*) FILTER (WHERE f1 > 0) AS m1, count(*) FILTER (WHERE f2 > 0) AS m2
  FROM found
), scored AS (
  SELECT article_id, title, url,
         round(ln(1 + (n - m1 + 0.5) / (m1 + 0.5)) * 2.2 * f1 / (f1 + 1.2 * (0.25 + 0.75 * length / a))
             + ln(1 + (n - m2 + 0.5) / (m2 + 0.5)) * 2.2 * f2 / (f2 + 1.2 * (0.25 + 0.75 * length / a)), 6) AS score
  FROM found, totals
  WHERE f1 > 0 OR f2 > 0
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, article_id) AS INTEGER) AS rank, article_id, score, title, url
FROM scored
ORDER BY rank
LIMIT 100
