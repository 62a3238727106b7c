SELECT article_id, title, description, url, source, published_at FROM articles
