-- One-day windows per stock from its newest mention before 2023-07-01 up to that instant.
WITH spans AS (
    SELECT stock,
           CAST(floor((epoch(TIMESTAMPTZ '2023-07-01 00:00:00+00') - epoch(max(time_published))) / 86400) AS BIGINT) + 1 AS d
    FROM mentions
    WHERE time_published < TIMESTAMPTZ '2023-07-01 00:00:00+00'
    GROUP BY stock
),
k AS (SELECT stock, UNNEST(range(0, d)) AS k FROM spans)
SELECT stock,
       to_timestamp(epoch(TIMESTAMPTZ '2023-07-01 00:00:00+00') - (k + 1) * 86400) AS window_start,
       to_timestamp(epoch(TIMESTAMPTZ '2023-07-01 00:00:00+00') - k * 86400) AS window_end
FROM k
