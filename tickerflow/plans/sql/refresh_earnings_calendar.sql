-- First calendar row per priced stock: earliest report date, fiscal end, estimate text.
SELECT stock, report_date, fiscal_date_ending,
    CAST(round(TRY_CAST(estimate AS DECIMAL(38,12)), 2) AS DECIMAL(15,2)) AS estimate, currency
FROM (
    SELECT NULLIF(UPPER(TRIM(symbol)), '') AS stock,
        TRY_CAST(TRY_STRPTIME(report_date, '%Y-%m-%d') AS DATE) AS report_date,
        TRY_CAST(TRY_STRPTIME(fiscal_date_ending, '%Y-%m-%d') AS DATE) AS fiscal_date_ending,
        estimate, currency
    FROM earnings_calendar
)
WHERE stock IN (SELECT NULLIF(UPPER(TRIM(stock)), '') FROM daily_bars)
QUALIFY row_number() OVER (
    PARTITION BY stock
    ORDER BY report_date NULLS LAST, fiscal_date_ending NULLS LAST, estimate NULLS LAST, currency NULLS FIRST
) = 1
