-- Every bar with its ten indicators, rows after the 364-row warm-up only.
SELECT * FROM (
    SELECT *,
        CASE WHEN count(adj_close) OVER w30 = 30 THEN avg(adj_close) OVER w30 END AS ma_30,
        CASE WHEN count(adj_close) OVER w50 = 50 THEN avg(adj_close) OVER w50 END AS ma_50,
        CASE WHEN count(adj_close) OVER w100 = 100 THEN avg(adj_close) OVER w100 END AS ma_100,
        CASE WHEN count(adj_close) OVER w200 = 200 THEN avg(adj_close) OVER w200 END AS ma_200,
        CASE WHEN count(adj_close) OVER w28 = 28 THEN max(adj_close) OVER w28 END AS high_4w,
        CASE WHEN count(adj_close) OVER w28 = 28 THEN min(adj_close) OVER w28 END AS low_4w,
        CASE WHEN count(adj_close) OVER w70 = 70 THEN max(adj_close) OVER w70 END AS high_10w,
        CASE WHEN count(adj_close) OVER w70 = 70 THEN min(adj_close) OVER w70 END AS low_10w,
        CASE WHEN count(adj_close) OVER w364 = 364 THEN max(adj_close) OVER w364 END AS high_52w,
        CASE WHEN count(adj_close) OVER w364 = 364 THEN min(adj_close) OVER w364 END AS low_52w
    FROM bars
    WINDOW
        w30 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
        w50 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
        w100 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
        w200 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
        w28 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW),
        w70 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 69 PRECEDING AND CURRENT ROW),
        w364 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 363 PRECEDING AND CURRENT ROW)
)
WHERE ma_30 IS NOT NULL AND ma_50 IS NOT NULL AND ma_100 IS NOT NULL AND ma_200 IS NOT NULL
  AND high_4w IS NOT NULL AND low_4w IS NOT NULL AND high_10w IS NOT NULL AND low_10w IS NOT NULL
  AND high_52w IS NOT NULL AND low_52w IS NOT NULL
