-- Every bar with the latest complete quarter, going by what was fetched before that day.
WITH versions AS (
  SELECT upper(trim(stock)) AS stock,
         CAST(TRY_STRPTIME(fiscal_date_ending, '%Y-%m-%d') AS DATE) AS fiscal_date_ending,
         CAST(TRY_STRPTIME(reported_date, '%Y-%m-%d') AS DATE) AS reported_date,
         TRY_CAST(reported_eps AS DOUBLE) AS reported_eps,
         TRY_CAST(estimated_eps AS DOUBLE) AS estimated_eps,
         fetched_at
  FROM earnings_reports
), known AS (
  SELECT b.stock, b.date, b.close, b.adj_close, v.* EXCLUDE (stock)
  FROM bars b
  JOIN versions v ON v.stock = b.stock AND v.fetched_at < b.date
  WHERE v.fiscal_date_ending IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY b.stock, b.date, v.fiscal_date_ending
    ORDER BY v.fetched_at DESC, v.reported_date DESC NULLS LAST, v.reported_eps DESC NULLS LAST, v.estimated_eps DESC NULLS LAST
  ) = 1
)
SELECT stock, date, close, adj_close,
       fiscal_date_ending AS earnings_fiscal_date_ending,
       reported_date AS earnings_reported_date,
       reported_eps AS earnings_reported_eps,
       estimated_eps AS earnings_estimated_eps,
       fetched_at AS earnings_fetched_at
FROM known
WHERE reported_date < date AND reported_eps IS NOT NULL AND estimated_eps IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock, date ORDER BY reported_date DESC, fiscal_date_ending DESC) = 1
