-- Every dated entry of every price payload that is JSON with a daily-series object.
-- `ok` marks payloads that are also free of throttle notes and error messages.
SELECT payload_id, fetched_at, stock, TRY_CAST(TRY_STRPTIME(day, '%Y-%m-%d') AS DATE) AS date,
    CASE WHEN isnan(v_open) OR isinf(v_open) THEN NULL ELSE v_open END AS open,
    CASE WHEN isnan(v_high) OR isinf(v_high) THEN NULL ELSE v_high END AS high,
    CASE WHEN isnan(v_low) OR isinf(v_low) THEN NULL ELSE v_low END AS low,
    CASE WHEN isnan(v_close) OR isinf(v_close) THEN NULL ELSE v_close END AS close,
    CASE WHEN isnan(v_adj) OR isinf(v_adj) THEN NULL ELSE v_adj END AS adj_close,
    COALESCE(TRY_CAST(v_volume_text AS BIGINT),
             CASE WHEN isnan(v_volume) OR isinf(v_volume) THEN NULL ELSE TRY_CAST(trunc(v_volume) AS BIGINT) END) AS volume,
    CASE WHEN isnan(v_div) OR isinf(v_div) THEN NULL ELSE v_div END AS dividend,
    CASE WHEN isnan(v_split) OR isinf(v_split) THEN NULL ELSE v_split END AS split,
    ok
FROM (
    SELECT payload_id, fetched_at, stock, day, ok,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."1. open"') AS DOUBLE) AS v_open,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."2. high"') AS DOUBLE) AS v_high,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."3. low"') AS DOUBLE) AS v_low,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."4. close"') AS DOUBLE) AS v_close,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."5. adjusted close"') AS DOUBLE) AS v_adj,
        json_extract_string(series, '$."' || day || '"."6. volume"') AS v_volume_text,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."6. volume"') AS DOUBLE) AS v_volume,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."7. dividend amount"') AS DOUBLE) AS v_div,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."8. split coefficient"') AS DOUBLE) AS v_split
    FROM (
        SELECT payload_id, fetched_at, stock, series, ok, unnest(json_keys(series)) AS day
        FROM (
            SELECT payload_id, fetched_at,
                NULLIF(UPPER(TRIM(json_extract_string(body, '$."Meta Data"."2. Symbol"'))), '') AS stock,
                json_extract(body, '$."Time Series (Daily)"') AS series,
                NOT list_contains(json_keys(body), 'Note') AND NOT list_contains(json_keys(body), 'Error Message') AS ok
            FROM price_payloads
            WHERE json_valid(body) AND json_type(body) = 'OBJECT'
        )
        WHERE json_type(series) = 'OBJECT'
    )
)
