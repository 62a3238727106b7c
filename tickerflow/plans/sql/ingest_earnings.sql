-- Quarters reported in the 730 days before 2023-07-01, EPS as DECIMAL(15,2), latest fetch winning.
SELECT stock, fiscal_date_ending, reported_date, reported_eps, estimated_eps
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY stock, fiscal_date_ending
        ORDER BY fetched_at DESC, reported_date DESC NULLS LAST, reported_eps DESC NULLS LAST,
                 estimated_eps DESC NULLS LAST, surprise DESC NULLS LAST
    ) AS rn
    FROM (
        SELECT
            NULLIF(UPPER(TRIM(stock)), '') AS stock,
            CAST(TRY_STRPTIME(fiscal_date_ending, '%Y-%m-%d') AS DATE) AS fiscal_date_ending,
            CAST(TRY_STRPTIME(reported_date, '%Y-%m-%d') AS DATE) AS reported_date,
            TRY_CAST(round(TRY_CAST(reported_eps AS DECIMAL(38, 12)), 2) AS DECIMAL(15, 2)) AS reported_eps,
            TRY_CAST(round(TRY_CAST(estimated_eps AS DECIMAL(38, 12)), 2) AS DECIMAL(15, 2)) AS estimated_eps,
            TRY_CAST(surprise AS DOUBLE) AS surprise,
            fetched_at
        FROM earnings_reports
    )
    WHERE stock IS NOT NULL AND fiscal_date_ending IS NOT NULL
      AND reported_date >= DATE '2021-07-01' AND reported_date < DATE '2023-07-01'
)
WHERE rn = 1
