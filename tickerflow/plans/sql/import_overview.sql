-- One row per company symbol from overview payloads: latest fetch, then highest payload id.
WITH o AS (
    SELECT payload_id, fetched_at,
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[0]') ELSE body END AS obj
    FROM overview_payloads WHERE json_valid(body)
),
a AS (
    SELECT payload_id, fetched_at, obj,
        NULLIF(UPPER(TRIM(json_extract_string(obj, '$.Symbol'))), '') AS symbol
    FROM o WHERE json_type(obj) = 'OBJECT'
),
w AS (
    SELECT * FROM a WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) = 1
),
v AS (
    SELECT symbol,
        json_extract_string(obj, '$.Name') AS name,
        json_extract_string(obj, '$.Sector') AS sector,
        TRY_CAST(json_extract_string(obj, '$.MarketCapitalization') AS DOUBLE) AS market_cap,
        TRY_CAST(json_extract_string(obj, '$.PERatio') AS DOUBLE) AS pe_ratio,
        TRY_CAST(json_extract_string(obj, '$.EPS') AS DOUBLE) AS eps,
        TRY_CAST(json_extract_string(obj, '$.Beta') AS DOUBLE) AS beta,
        TRY_CAST(json_extract_string(obj, '$.DividendYield') AS DOUBLE) AS dividend_yield,
        TRY_CAST(json_extract_string(obj, '$."52WeekHigh"') AS DOUBLE) AS week52_high,
        TRY_CAST(json_extract_string(obj, '$."52WeekLow"') AS DOUBLE) AS week52_low,
        TRY_CAST(TRY_STRPTIME(json_extract_string(obj, '$.LatestQuarter'), '%Y-%m-%d') AS DATE) AS latest_quarter,
        TRY_CAST(TRY_STRPTIME(json_extract_string(obj, '$.DividendDate'), '%Y-%m-%d') AS DATE) AS dividend_date
    FROM w
)
SELECT symbol, name, sector,
    CASE WHEN isnan(market_cap) OR isinf(market_cap) THEN NULL ELSE market_cap END AS market_cap,
    CASE WHEN isnan(pe_ratio) OR isinf(pe_ratio) THEN NULL ELSE pe_ratio END AS pe_ratio,
    CASE WHEN isnan(eps) OR isinf(eps) THEN NULL ELSE eps END AS eps,
    CASE WHEN isnan(beta) OR isinf(beta) THEN NULL ELSE beta END AS beta,
    CASE WHEN isnan(dividend_yield) OR isinf(dividend_yield) THEN NULL ELSE dividend_yield END AS dividend_yield,
    CASE WHEN isnan(week52_high) OR isinf(week52_high) THEN NULL ELSE week52_high END AS week52_high,
    CASE WHEN isnan(week52_low) OR isinf(week52_low) THEN NULL ELSE week52_low END AS week52_low,
    latest_quarter, dividend_date
FROM v
