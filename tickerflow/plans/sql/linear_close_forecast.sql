-- Close on open per stock over the train rows; metrics on the last 12 months.
WITH r AS (
    SELECT stock, date, open, close,
        CAST(max(date) OVER (PARTITION BY stock) - INTERVAL 12 MONTH AS DATE) AS cutoff
    FROM bars WHERE open IS NOT NULL AND close IS NOT NULL
),
fit AS (
    SELECT stock, count(*) AS n_train,
        CASE WHEN count(*) >= 2 AND var_pop(open) > 0 THEN regr_slope(close, open) END AS slope,
        CASE WHEN count(*) >= 2 AND var_pop(open) > 0 THEN regr_intercept(close, open) END AS intercept
    FROM r WHERE date <= cutoff GROUP BY stock
),
t AS (
    SELECT r.stock, r.close, fit.intercept + fit.slope * r.open AS p FROM r JOIN fit USING (stock) WHERE r.date > r.cutoff
),
m AS (
    SELECT stock, count(*) AS n_test,
        sqrt(sum((close - p) * (close - p)) FILTER (WHERE p IS NOT NULL) / count(p)) AS rmse,
        avg(close) FILTER (WHERE p IS NOT NULL) AS mean_close,
        var_pop(close) FILTER (WHERE p IS NOT NULL) * count(p) AS sst,
        sum((close - p) * (close - p)) FILTER (WHERE p IS NOT NULL) AS sse
    FROM t GROUP BY stock
)
SELECT fit.stock, fit.n_train, COALESCE(m.n_test, 0)::BIGINT AS n_test, fit.slope, fit.intercept,
    m.rmse, m.rmse / m.mean_close AS nrmse, CASE WHEN m.sst > 0 THEN 1 - m.sse / m.sst END AS r2
FROM fit LEFT JOIN m USING (stock)
