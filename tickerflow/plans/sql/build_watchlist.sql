-- Top 1000 equities by mentions in the calendar month before 2023-07-01.
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, stock) AS INTEGER) AS rank, stock, mentions
FROM (
    SELECT stock, count(*) AS mentions
    FROM mentions
    WHERE time_published >= TIMESTAMPTZ '2023-06-01 00:00:00+00'
      AND time_published < TIMESTAMPTZ '2023-07-01 00:00:00+00'
      AND lower(stock) NOT LIKE '%crypto%' AND lower(stock) NOT LIKE '%forex%'
    GROUP BY stock
)
QUALIFY row_number() OVER (ORDER BY mentions DESC, stock) <= 1000
