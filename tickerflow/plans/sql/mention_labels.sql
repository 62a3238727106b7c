-- Score-implied label, normalised stored label, its ordinal code and agreement.
SELECT
    ingest_seq,
    implied_label,
    stored_label,
    CASE stored_label WHEN 'Bearish' THEN 0 WHEN 'Somewhat-Bearish' THEN 1 WHEN 'Neutral' THEN 2
                      WHEN 'Somewhat-Bullish' THEN 3 WHEN 'Bullish' THEN 4 END AS label_code,
    stored_label = implied_label AS agrees
FROM (
    SELECT
        ingest_seq,
        replace(sentiment_label, '_', '-') AS stored_label,
        CASE
            WHEN sentiment IS NULL THEN NULL
            WHEN CAST(sentiment AS DOUBLE) <= -0.35 THEN 'Bearish'
            WHEN CAST(sentiment AS DOUBLE) <= -0.15 THEN 'Somewhat-Bearish'
            WHEN CAST(sentiment AS DOUBLE) < 0.15 THEN 'Neutral'
            WHEN CAST(sentiment AS DOUBLE) < 0.35 THEN 'Somewhat-Bullish'
            ELSE 'Bullish'
        END AS implied_label
    FROM news_mentions
)
