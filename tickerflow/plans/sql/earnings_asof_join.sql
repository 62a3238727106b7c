-- Every bar with the latest complete quarter reported strictly before its date.
SELECT b.stock, b.date, b.close, b.adj_close,
       q.fiscal_date_ending AS earnings_fiscal_date_ending,
       q.reported_date AS earnings_reported_date,
       q.reported_eps AS earnings_reported_eps,
       q.estimated_eps AS earnings_estimated_eps
FROM bars b
JOIN quarters q
  ON q.stock = b.stock AND q.reported_date < b.date
WHERE q.reported_date IS NOT NULL AND q.reported_eps IS NOT NULL AND q.estimated_eps IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.stock, b.date ORDER BY q.reported_date DESC, q.fiscal_date_ending DESC) = 1
