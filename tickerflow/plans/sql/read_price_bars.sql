SELECT payload_id, fetched_at, stock, date, open, high, low, close, adj_close, volume, dividend, split
FROM payload_bars
