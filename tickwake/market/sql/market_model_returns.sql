-- uses: price_bars, index_bars, window_prices
WITH paired AS (
    SELECT p.company_id, p.bar_no, p.trade_date, p.close, b.close AS index_close
    FROM price_bars p
    JOIN index_bars b ON b.trade_date = p.trade_date AND b.index_name = 'SPY'
    WHERE p.close > 0.0001 AND b.close > 0.0001
), observations AS (
    SELECT b.company_id, b.trade_date,
           (b.close - a.close)::DOUBLE / a.close * 100 AS y,
           ((b.index_close * 10000)::BIGINT / (a.index_close * 10000)::BIGINT - 1) * 100 AS x
    FROM paired a
    JOIN paired b ON b.company_id = a.company_id AND b.bar_no = a.bar_no + 1
), fits AS (
    SELECT e.id AS event_id, count(x)::INT AS n,
           CASE WHEN n >= 30 AND min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
           CASE WHEN n >= 30 AND min(x) < max(x) THEN regr_slope(y, x) END AS beta
    FROM guidance_events e
    LEFT JOIN observations o ON o.company_id = e.company_id
          AND trade_date BETWEEN announcement_date - 180 AND announcement_date - 1
    GROUP BY e.id
)
SELECT f.*, (p1 - p0) / p0 * 100 - alpha - beta * (b1 - b0) / b0 * 100 AS model_abnormal
FROM fits f
JOIN window_prices w ON w.event_id = f.event_id AND w.window_days = 1
