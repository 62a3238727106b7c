-- Latest volume against the mean and sample deviation of the 30 days before 2023-07-01.
SELECT
    stock,
    max(date) AS last_date,
    arg_max(volume, date) AS last_volume,
    avg(CAST(volume AS DOUBLE)) AS mean_volume,
    stddev_samp(CAST(volume AS DOUBLE)) AS sd_volume,
    CASE WHEN count(volume) >= 2 AND stddev_samp(CAST(volume AS DOUBLE)) <> 0
         THEN (arg_max(volume, date) - avg(CAST(volume AS DOUBLE))) / stddev_samp(CAST(volume AS DOUBLE))
    END AS zscore,
    CAST(count(volume) AS INTEGER) AS n_days
FROM bars
WHERE date >= DATE '2023-06-01' AND date < DATE '2023-07-01' AND volume IS NOT NULL
GROUP BY stock
