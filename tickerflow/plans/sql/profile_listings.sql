-- Per listing column: non-null count, distinct values, most frequent value (ties: smallest).
WITH long AS (
    UNPIVOT (SELECT symbol, name, exchange, asset_type, ipo_date, delisting_date, status FROM listings)
    ON symbol, name, exchange, asset_type, ipo_date, delisting_date, status
    INTO NAME "column" VALUE value
),
per_value AS (
    SELECT "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
)
SELECT "column", sum(n)::BIGINT AS count, count(*)::BIGINT AS "distinct",
       arg_min(value, (-n, value)) AS top, max(n)::BIGINT AS freq
FROM per_value GROUP BY "column"
