-- Reported quarters and upcoming calendar rows of known stocks, stacked.
SELECT stock, 'reported' AS kind, fiscal_date_ending, reported_date AS report_date, reported_eps, estimated_eps AS estimate
FROM quarters
UNION ALL
SELECT NULLIF(UPPER(TRIM(symbol)), '') AS stock, 'upcoming' AS kind,
       CAST(TRY_STRPTIME(fiscal_date_ending, '%Y-%m-%d') AS DATE),
       CAST(TRY_STRPTIME(report_date, '%Y-%m-%d') AS DATE),
       CAST(NULL AS DOUBLE),
       CASE WHEN isnan(TRY_CAST(estimate AS DOUBLE)) OR isinf(TRY_CAST(estimate AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(estimate AS DOUBLE) END
FROM earnings_calendar
WHERE NULLIF(UPPER(TRIM(symbol)), '') IN (SELECT stock FROM quarters)
