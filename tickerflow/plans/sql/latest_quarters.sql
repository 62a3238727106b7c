-- Each stock's ten most recent fiscal quarters.
SELECT stock, CAST(row_number() OVER (PARTITION BY stock ORDER BY fiscal_date_ending DESC) AS INTEGER) AS rank,
       fiscal_date_ending, reported_date, reported_eps, estimated_eps
FROM quarters
QUALIFY row_number() OVER (PARTITION BY stock ORDER BY fiscal_date_ending DESC) <= 10
