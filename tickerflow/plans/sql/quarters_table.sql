-- The typed earnings table: one row per (stock, fiscal quarter), latest fetch winning.
SELECT stock, fiscal_date_ending, reported_date, reported_eps, estimated_eps, surprise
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
            CASE WHEN isnan(TRY_CAST(reported_eps AS DOUBLE)) OR isinf(TRY_CAST(reported_eps AS DOUBLE))
                 THEN NULL ELSE TRY_CAST(reported_eps AS DOUBLE) END AS reported_eps,
            CASE WHEN isnan(TRY_CAST(estimated_eps AS DOUBLE)) OR isinf(TRY_CAST(estimated_eps AS DOUBLE))
                 THEN NULL ELSE TRY_CAST(estimated_eps AS DOUBLE) END AS estimated_eps,
            CASE WHEN isnan(TRY_CAST(surprise AS DOUBLE)) OR isinf(TRY_CAST(surprise AS DOUBLE))
                 THEN NULL ELSE TRY_CAST(surprise AS DOUBLE) END AS surprise,
            fetched_at
        FROM earnings_reports
    )
    WHERE stock IS NOT NULL AND fiscal_date_ending IS NOT NULL
)
WHERE rn = 1
