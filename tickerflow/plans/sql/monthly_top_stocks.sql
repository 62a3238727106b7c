-- The 50 most mentioned stocks of every calendar month.
SELECT year, month, CAST(row_number() OVER (PARTITION BY year, month ORDER BY mentions DESC, stock) AS INTEGER) AS rank,
       stock, mentions
FROM (
    SELECT CAST(year(timezone('UTC', time_published)) AS INTEGER) AS year,
           CAST(month(timezone('UTC', time_published)) AS INTEGER) AS month,
           stock, count(*) AS mentions
    FROM mentions
    GROUP BY 1, 2, 3
)
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY mentions DESC, stock) <= 50
