-- Clean daily bars.
SELECT * FROM bars
