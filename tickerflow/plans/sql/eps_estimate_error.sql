-- Mean absolute gap between reported and estimated EPS, and the latest quarter's report date.
WITH agg AS (
    SELECT stock,
           count(CASE WHEN reported_eps IS NOT NULL AND estimated_eps IS NOT NULL THEN 1 END) AS n,
           avg(abs(reported_eps - estimated_eps)) AS mean_abs_error,
           max(fiscal_date_ending) AS latest_fiscal
    FROM quarters GROUP BY stock
)
SELECT a.stock, a.n, a.mean_abs_error, a.latest_fiscal, q.reported_date AS latest_reported
FROM agg a JOIN quarters q ON q.stock = a.stock AND q.fiscal_date_ending = a.latest_fiscal
