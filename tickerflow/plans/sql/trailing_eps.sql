-- Sum of the last four reported EPS values, in report order.
SELECT stock, fiscal_date_ending, reported_date,
       CASE WHEN count(reported_eps) OVER w = 4 THEN sum(reported_eps) OVER w END AS ttm_eps
FROM quarters
WHERE reported_eps IS NOT NULL AND reported_date IS NOT NULL
WINDOW w AS (PARTITION BY stock ORDER BY reported_date, fiscal_date_ending ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
