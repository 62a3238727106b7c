-- Wire articles with one source label (id unless empty, else name) and a UTC time.
SELECT article_id, title, description, url,
    COALESCE(NULLIF(source.id, ''), source.name) AS source,
    COALESCE(TRY_STRPTIME(published_at, '%Y-%m-%dT%H:%M:%SZ'),
             TRY_STRPTIME(published_at, '%Y-%m-%d %H:%M:%S')) AS published_at,
    language
FROM wire_articles
