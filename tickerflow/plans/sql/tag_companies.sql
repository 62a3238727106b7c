-- Brute force: every article against every name variant, as a padded substring test
-- over the space-joined lower-case words of each.
WITH n AS (
    SELECT symbol, name, regexp_extract_all(lower(name), '[\p{L}\p{N}]+') AS w FROM listings WHERE name IS NOT NULL
),
v AS (
    SELECT symbol, name, array_to_string(w, ' ') AS g FROM n WHERE len(w) > 0
    UNION
    SELECT symbol, name, array_to_string(w[1:len(w) - 1], ' ') FROM n
    WHERE len(w) > 1 AND w[len(w)] IN ('inc', 'corp', 'corporation', 'co', 'ltd', 'group', 'plc')
),
a AS (
    SELECT article_id,
        ' ' || array_to_string(regexp_extract_all(lower(title || ' ' || COALESCE(description, '')), '[\p{L}\p{N}]+'), ' ') || ' ' AS t
    FROM wire_articles
)
SELECT DISTINCT a.article_id, v.symbol, v.name FROM a, v WHERE contains(a.t, ' ' || v.g || ' ')
