-- Gain per calendar quarter of the 20 EPS growth leaders known at its start, and of all stocks.
WITH gains AS (
  SELECT CAST(date_trunc('quarter', date) AS DATE) AS quarter_start, stock,
         arg_max(adj_close, date) / arg_min(adj_close, date) - 1 AS gain
  FROM bars WHERE adj_close > 0 AND date < DATE '2023-07-01'
  GROUP BY 1, 2
), known AS (
  SELECT s.quarter_start, q.stock, q.fiscal_date_ending, q.reported_eps,
         lag(q.reported_eps) OVER w AS previous_eps,
         row_number() OVER w AS quarters,
         q.fiscal_date_ending = max(q.fiscal_date_ending) OVER (PARTITION BY s.quarter_start, q.stock) AS newest
  FROM (SELECT DISTINCT quarter_start FROM gains) s
  JOIN quarters q ON q.reported_date < s.quarter_start
  WHERE q.reported_eps IS NOT NULL
  WINDOW w AS (PARTITION BY s.quarter_start, q.stock ORDER BY q.fiscal_date_ending)
), leaders AS (
  SELECT quarter_start, stock FROM known
  WHERE newest AND quarters >= 3 AND reported_eps > previous_eps AND previous_eps <> 0
  QUALIFY row_number() OVER (
    PARTITION BY quarter_start ORDER BY (reported_eps - previous_eps) / abs(previous_eps) DESC, stock
  ) <= 20
), per_quarter AS (
  SELECT g.quarter_start, count(l.stock) AS picks,
         avg(gain) FILTER (WHERE l.stock IS NOT NULL) AS mean_gain, avg(gain) AS market_gain
  FROM gains g LEFT JOIN leaders l ON l.quarter_start = g.quarter_start AND l.stock = g.stock
  GROUP BY 1
  HAVING count(l.stock) > 0
)
SELECT *, exp(sum(ln(1 + mean_gain)) OVER (ORDER BY quarter_start)) - 1 AS total_gain,
       exp(sum(ln(1 + market_gain)) OVER (ORDER BY quarter_start)) - 1 AS total_market_gain
FROM per_quarter
