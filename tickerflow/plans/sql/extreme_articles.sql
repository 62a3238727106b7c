-- Two lowest and two highest scores, ties by article_id.
SELECT 'negative' AS side, CAST(row_number() OVER (ORDER BY score, article_id) AS INTEGER) AS rank,
       article_id, title, score
FROM article_scores QUALIFY rank <= 2
UNION ALL
SELECT 'positive', CAST(row_number() OVER (ORDER BY score DESC, article_id) AS INTEGER), article_id, title, score
FROM article_scores QUALIFY row_number() OVER (ORDER BY score DESC, article_id) <= 2
