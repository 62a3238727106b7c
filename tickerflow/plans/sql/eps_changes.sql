-- Quarter-on-quarter EPS change and change over the previous EPS magnitude.
SELECT stock, fiscal_date_ending, reported_eps,
       reported_eps - lag(reported_eps) OVER w AS change,
       (reported_eps - lag(reported_eps) OVER w) / NULLIF(abs(lag(reported_eps) OVER w), 0) AS pct_change
FROM quarters
WHERE reported_eps IS NOT NULL
WINDOW w AS (PARTITION BY stock ORDER BY fiscal_date_ending)
