-- Weekly inputs from indicator rows and weighted daily tone: last close values, first of the rest.
WITH daily AS (
    SELECT stock, CAST(timezone('UTC', time_published) AS DATE) AS date,
        sum(CASE WHEN sentiment IS NOT NULL AND relevance_score IS NOT NULL THEN sentiment * relevance_score END)
            / NULLIF(sum(CASE WHEN sentiment IS NOT NULL AND relevance_score IS NOT NULL THEN relevance_score END), 0)
            AS sentiment
    FROM mentions GROUP BY 1, 2
),
r AS (
    SELECT i.*, d.sentiment, CAST(i.date + CAST((7 - isodow(i.date)) % 7 AS INTEGER) AS DATE) AS period_end
    FROM feature_rows_indicators i LEFT JOIN daily d ON d.stock = i.stock AND d.date = i.date
)
SELECT stock, period_end,
    arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
    arg_max(adj_close, date) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
    arg_min(volume, date) FILTER (WHERE volume IS NOT NULL) AS volume,
    arg_min(ma_30, date) FILTER (WHERE ma_30 IS NOT NULL) AS ma_30,
    arg_min(ma_200, date) FILTER (WHERE ma_200 IS NOT NULL) AS ma_200,
    arg_min(high_52w, date) FILTER (WHERE high_52w IS NOT NULL) AS high_52w,
    arg_min(low_52w, date) FILTER (WHERE low_52w IS NOT NULL) AS low_52w,
    arg_min(sentiment, date) FILTER (WHERE sentiment IS NOT NULL) AS sentiment
FROM r GROUP BY stock, period_end
