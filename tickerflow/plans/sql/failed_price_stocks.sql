-- Requested stocks whose every price payload failed, with the failure count and the sorted statuses seen.
WITH t AS (
    SELECT stock_requested,
        CASE
            WHEN NOT json_valid(body) THEN 'corrupt'
            WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'Note') THEN 'throttled'
            WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'Error Message') THEN 'error'
            WHEN json_type(body) <> 'OBJECT'
                 OR json_type(body, '$."Time Series (Daily)"') IS DISTINCT FROM 'OBJECT'
                 OR len(json_keys(body, '$."Time Series (Daily)"')) = 0 THEN 'missing_series'
            ELSE 'ok'
        END AS status
    FROM price_payloads
)
SELECT stock_requested, count(*) AS payloads, list_sort(list_distinct(list(status))) AS statuses
FROM t
GROUP BY stock_requested
HAVING NOT bool_or(status = 'ok')
