SELECT stock, date, open, target, prev_adj_close, prev_volume, prev_ma_30, prev_ma_200, prev_high_52w,
    prev_low_52w, prev_earnings_reported_eps, prev_sentiment, prev_wsent_7, prev_wsent_30
FROM feature_table_rows
