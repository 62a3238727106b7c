-- Per stock, the ten others with the largest share of common articles.
WITH named AS (SELECT DISTINCT article_url, stock FROM mentions),
counts AS (SELECT stock, count(*) AS articles FROM named GROUP BY stock),
pairs AS (
  SELECT a.stock, b.stock AS related, count(*) AS together
  FROM named a JOIN named b ON a.article_url = b.article_url AND a.stock <> b.stock
  GROUP BY a.stock, b.stock
), scored AS (
  SELECT p.*, together / (x.articles + y.articles - together) AS similarity
  FROM pairs p JOIN counts x ON x.stock = p.stock JOIN counts y ON y.stock = p.related
)
SELECT stock, CAST(row_number() OVER (PARTITION BY stock ORDER BY similarity DESC, related) AS INTEGER) AS rank,
       related, together, similarity
FROM scored
QUALIFY rank <= 10
