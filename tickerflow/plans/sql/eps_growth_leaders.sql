-- Top 20 stocks by latest-quarter EPS growth over the previous quarter's EPS magnitude.
WITH q AS (
    SELECT stock, fiscal_date_ending, reported_eps,
           lag(reported_eps) OVER (PARTITION BY stock ORDER BY fiscal_date_ending) AS previous_eps,
           count(*) OVER (PARTITION BY stock) AS quarters,
           row_number() OVER (PARTITION BY stock ORDER BY fiscal_date_ending DESC) AS recency
    FROM quarters
    WHERE reported_eps IS NOT NULL AND reported_date IS NOT NULL
),
growing AS (
    SELECT stock, fiscal_date_ending, reported_eps, previous_eps,
           (reported_eps - previous_eps) / abs(previous_eps) AS growth
    FROM q
    WHERE recency = 1 AND quarters >= 3 AND reported_eps > previous_eps AND previous_eps <> 0
)
SELECT CAST(row_number() OVER (ORDER BY growth DESC, stock) AS INTEGER) AS rank, *
FROM growing
QUALIFY row_number() OVER (ORDER BY growth DESC, stock) <= 20
