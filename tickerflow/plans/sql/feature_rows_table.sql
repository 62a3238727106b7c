-- Feature rows before lagging: indicator rows, latest published quarter (stocks
-- with quarters only), daily and rolling tone carried forward over bars.
WITH ind AS (SELECT * FROM feature_rows_indicators),
q AS (
    SELECT * FROM quarters
    WHERE reported_date IS NOT NULL AND reported_eps IS NOT NULL AND estimated_eps IS NOT NULL
),
eq AS (
    SELECT i.stock, i.date, q.reported_eps AS earnings_reported_eps
    FROM ind i JOIN q ON q.stock = i.stock AND q.reported_date < i.date
    QUALIFY row_number() OVER (PARTITION BY i.stock, i.date ORDER BY q.reported_date DESC, q.fiscal_date_ending DESC) = 1
),
e AS (
    SELECT i.*, eq.earnings_reported_eps FROM ind i LEFT JOIN eq ON eq.stock = i.stock AND eq.date = i.date
    WHERE eq.stock IS NOT NULL OR i.stock NOT IN (SELECT stock FROM q)
),
daily AS (
    SELECT stock, CAST(timezone('UTC', time_published) AS DATE) AS date,
        sum(CASE WHEN sentiment IS NOT NULL AND relevance_score IS NOT NULL THEN sentiment * relevance_score END)
            / NULLIF(sum(CASE WHEN sentiment IS NOT NULL AND relevance_score IS NOT NULL THEN relevance_score END), 0)
            AS ws
    FROM mentions GROUP BY 1, 2
),
roll AS (
    SELECT stock, date, ws,
        CASE WHEN count(ws) OVER w7 = 7 THEN avg(ws) OVER w7 END AS w7,
        CASE WHEN count(ws) OVER w30 = 30 THEN avg(ws) OVER w30 END AS w30
    FROM daily
    WINDOW w7 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
f AS (
    SELECT e.*,
        last_value(r.ws IGNORE NULLS) OVER w AS sentiment,
        last_value(r.w7 IGNORE NULLS) OVER w AS wsent_7,
        last_value(r.w30 IGNORE NULLS) OVER w AS wsent_30
    FROM e LEFT JOIN roll r ON r.stock = e.stock AND r.date = e.date
    WINDOW w AS (PARTITION BY e.stock ORDER BY e.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * FROM f
WHERE stock NOT IN (SELECT stock FROM mentions)
   OR (sentiment IS NOT NULL AND wsent_7 IS NOT NULL AND wsent_30 IS NOT NULL)
