-- Bars whose volume is at least 3 sample deviations above the previous 30 bars' mean.
SELECT stock, date, volume, baseline_mean, zscore FROM (
    SELECT stock, date, volume, baseline_mean,
           CASE WHEN sd <> 0 THEN (volume - baseline_mean) / sd END AS zscore
    FROM (
        SELECT stock, date, volume,
               CASE WHEN count(volume) OVER w = 30 THEN avg(CAST(volume AS DOUBLE)) OVER w END AS baseline_mean,
               CASE WHEN count(volume) OVER w = 30 THEN stddev_samp(CAST(volume AS DOUBLE)) OVER w END AS sd
        FROM bars
        WHERE volume IS NOT NULL
        WINDOW w AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    )
)
WHERE zscore >= 3
