-- Active symbols by mention rows (most first), unmentioned ones alphabetically after.
WITH counts AS (
    SELECT NULLIF(UPPER(TRIM(stock)), '') AS stock, count(*) AS mentions
    FROM news_mentions WHERE NULLIF(UPPER(TRIM(stock)), '') IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY c.mentions DESC NULLS LAST, l.symbol) AS INTEGER) AS priority,
       l.symbol, c.mentions
FROM listed l LEFT JOIN counts c ON c.stock = l.symbol
