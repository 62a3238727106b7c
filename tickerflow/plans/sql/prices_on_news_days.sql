-- Bars on days their stock was mentioned.
SELECT stock, date, open, high, low, close, adj_close, volume
FROM bars b
WHERE EXISTS (
    SELECT 1 FROM mentions m
    WHERE m.stock = b.stock AND CAST(timezone('UTC', m.time_published) AS DATE) = b.date
)
