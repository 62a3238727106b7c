-- Active listings: no delisting date, status containing Active; per name the
-- latest IPO wins (then the highest symbol); nameless rows are kept each.
SELECT symbol, name, exchange, asset_type, ipo_date, CAST(year(ipo_date) AS INTEGER) AS ipo_year
FROM (
    SELECT symbol, name, exchange, asset_type, TRY_CAST(TRY_STRPTIME(ipo_date, '%Y-%m-%d') AS DATE) AS ipo_date
    FROM listings
    WHERE (delisting_date IS NULL OR trim(delisting_date) IN ('', 'null')) AND status LIKE '%Active%'
)
QUALIFY name IS NULL
    OR row_number() OVER (PARTITION BY name ORDER BY ipo_date DESC NULLS LAST, symbol DESC) = 1
