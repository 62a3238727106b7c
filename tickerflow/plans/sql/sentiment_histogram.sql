-- 30 equal-width bins of mention tone from its minimum to its maximum, empty bins included.
WITH v AS (SELECT sentiment AS s FROM mentions WHERE sentiment IS NOT NULL),
b AS (SELECT min(s) AS lo, max(s) AS hi, (max(s) - min(s)) / 30 AS w FROM v),
counted AS (
    SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE LEAST(CAST(floor((v.s - b.lo) / b.w) AS BIGINT) + 1, 30) END AS bin,
           count(*) AS n
    FROM v, b GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin,
       b.lo + (g.bin - 1) * b.w AS lower,
       CASE WHEN b.hi = b.lo THEN b.hi ELSE b.lo + g.bin * b.w END AS upper,
       coalesce(c.n, 0) AS count
FROM (SELECT range AS bin FROM range(1, 31)) g
CROSS JOIN b
LEFT JOIN counted c ON c.bin = g.bin
WHERE b.lo IS NOT NULL AND (g.bin = 1 OR b.hi > b.lo)
