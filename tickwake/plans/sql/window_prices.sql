-- The stock's (p) and the benchmark's (b) first and last close of every announcement and window
-- from 0 to 20 days, in ten-thousandths. A first close of 0 is null.
-- uses: price_bars, index_bars
WITH spy AS (
    SELECT * FROM index_bars WHERE index_name = 'SPY'
), anchored AS (
    SELECT e.id AS event_id, e.company_id, e.announcement_date,
           p.bar_no AS stock_no, p.close AS p0, b.bar_no AS index_no, b.close AS b0,
           unnest(range(21))::INT AS window_days
    FROM guidance_events e
    ASOF LEFT JOIN price_bars p
        ON p.company_id = e.company_id AND e.announcement_date <= p.trade_date
    ASOF LEFT JOIN spy b ON e.announcement_date <= b.trade_date
)
SELECT a.event_id, a.window_days,
       (nullif(a.p0, 0) * 10000)::HUGEINT AS p0,
       CASE WHEN p.trade_date <= a.announcement_date + a.window_days + 14
            THEN (p.close * 10000)::HUGEINT END AS p1,
       (nullif(a.b0, 0) * 10000)::HUGEINT AS b0,
       (b.close * 10000)::HUGEINT AS b1
FROM anchored a
LEFT JOIN price_bars p ON p.company_id = a.company_id AND p.bar_no = a.stock_no + a.window_days
LEFT JOIN spy b ON b.bar_no = a.index_no + a.window_days
