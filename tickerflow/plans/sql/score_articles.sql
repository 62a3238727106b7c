SELECT * FROM article_scores
