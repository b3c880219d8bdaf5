-- uses: price_bars
WITH daily AS (
    SELECT *, (close - lag(close) OVER s)::DOUBLE / nullif(lag(close) OVER s, 0) * 100 AS move
    FROM price_bars
    WINDOW s AS (PARTITION BY company_id ORDER BY trade_date)
)
SELECT e.id AS event_id,
       stddev_samp(move) FILTER (trade_date < announcement_date) AS volatility_before,
       stddev_samp(move) FILTER (trade_date >= announcement_date) AS volatility_after,
       avg(volume) FILTER (trade_date < announcement_date) AS volume_before,
       avg(volume) FILTER (trade_date >= announcement_date) AS volume_after
FROM guidance_events e
LEFT JOIN daily d ON d.company_id = e.company_id
                 AND trade_date BETWEEN announcement_date - 28 AND announcement_date + 27
GROUP BY e.id
