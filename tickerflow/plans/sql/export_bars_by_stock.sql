-- Clean bars as written per stock and read back.
SELECT * FROM bars
