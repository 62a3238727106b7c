-- Tone, prices and trailing earnings per stock and calendar day, gaps filled from earlier days.
WITH tone AS (
    SELECT stock, CAST(timezone('UTC', time_published) AS DATE) AS date,
        sum(sentiment * relevance_score) / NULLIF(sum(relevance_score) FILTER (sentiment IS NOT NULL), 0) AS sentiment
    FROM mentions GROUP BY 1, 2
),
days AS (
    SELECT stock, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT stock, min(date) AS first, max(date) AS last FROM tone GROUP BY stock)
    WHERE stock IN (SELECT stock FROM bars)
),
sums AS (
    SELECT stock, fiscal_date_ending, reported_date,
        CASE WHEN count(*) OVER w = 4 THEN sum(reported_eps) OVER w END AS ttm_eps
    FROM quarters WHERE reported_eps IS NOT NULL AND reported_date IS NOT NULL
    WINDOW w AS (PARTITION BY stock ORDER BY reported_date, fiscal_date_ending ROWS 3 PRECEDING)
),
reports AS (
    SELECT * FROM sums
    QUALIFY row_number() OVER (PARTITION BY stock, reported_date ORDER BY fiscal_date_ending DESC) = 1
),
filled AS (
    SELECT d.stock, d.date, t.sentiment,
        CASE WHEN count(t.sentiment) OVER w7 = 7 THEN avg(t.sentiment) OVER w7 END AS weekly_sentiment,
        CASE WHEN count(t.sentiment) OVER w30 = 30 THEN avg(t.sentiment) OVER w30 END AS monthly_sentiment,
        b.open, b.high, b.low, b.close, b.adj_close, b.volume, r.ttm_eps AS past_4_quarters
    FROM days d
    LEFT JOIN tone t ON t.stock = d.stock AND t.date = d.date
    LEFT JOIN bars b ON b.stock = d.stock AND b.date = d.date
    ASOF LEFT JOIN reports r ON r.stock = d.stock AND r.reported_date < d.date
    WINDOW w7 AS (PARTITION BY d.stock ORDER BY d.date ROWS 6 PRECEDING),
           w30 AS (PARTITION BY d.stock ORDER BY d.date ROWS 29 PRECEDING)
)
SELECT stock, date,
    last_value(sentiment IGNORE NULLS) OVER seen AS sentiment,
    last_value(weekly_sentiment IGNORE NULLS) OVER seen AS weekly_sentiment,
    last_value(monthly_sentiment IGNORE NULLS) OVER seen AS monthly_sentiment,
    last_value(open IGNORE NULLS) OVER seen AS open,
    last_value(high IGNORE NULLS) OVER seen AS high,
    last_value(low IGNORE NULLS) OVER seen AS low,
    last_value(close IGNORE NULLS) OVER seen AS close,
    last_value(adj_close IGNORE NULLS) OVER seen AS adj_close,
    last_value(volume IGNORE NULLS) OVER seen AS volume,
    last_value(past_4_quarters IGNORE NULLS) OVER seen AS past_4_quarters
FROM filled
WINDOW seen AS (PARTITION BY stock ORDER BY date ROWS UNBOUNDED PRECEDING)
