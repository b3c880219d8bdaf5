-- uses: price_bars
WITH anchored AS (
    SELECT e.id AS event_id, e.company_id, e.announcement_date, p.bar_no, p.close, p.adj_close,
           unnest([0, 1, 3, 5, 20]) AS window_days
    FROM guidance_events e
    ASOF LEFT JOIN price_bars p
        ON p.company_id = e.company_id AND e.announcement_date <= p.trade_date
)
SELECT a.event_id, a.window_days,
       (p.close - a.close)::DOUBLE / nullif(a.close, 0) * 100 AS stock_return,
       (p.adj_close - a.adj_close)::DOUBLE / nullif(a.adj_close, 0) * 100 AS adjusted_return
FROM anchored a
LEFT JOIN price_bars p ON p.company_id = a.company_id AND p.bar_no = a.bar_no + a.window_days
                      AND p.trade_date <= a.announcement_date + a.window_days + 14
