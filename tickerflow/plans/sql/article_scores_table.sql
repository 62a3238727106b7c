-- Lexicon score per distinct title (lowest article_id kept): s = sum of word weights.
WITH a AS (
    SELECT article_id, title, description FROM wire_articles
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY article_id) = 1
),
w AS (
    SELECT article_id, unnest(regexp_extract_all(lower(title || ' ' || COALESCE(description, '')), '\p{L}+')) AS word
    FROM a
),
s AS (
    SELECT w.article_id, sum(l.weight) AS s FROM w JOIN sentiment_words l ON l.word = w.word GROUP BY w.article_id
)
SELECT a.article_id, a.title, COALESCE(s.s, 0.0) AS raw_score,
    COALESCE(s.s, 0.0) / sqrt(COALESCE(s.s, 0.0) * COALESCE(s.s, 0.0) + 15) AS score
FROM a LEFT JOIN s ON s.article_id = a.article_id
