-- uses: price_bars, index_bars
SELECT e.id AS event_id, p.trade_date AS stock_date, p.close AS stock_close,
       b.trade_date AS benchmark_date, b.close AS benchmark_close,
       (p.trade_date - e.announcement_date)::INT AS lag_days,
       p.trade_date = b.trade_date AS same_day
FROM guidance_events e
ASOF LEFT JOIN price_bars p ON p.company_id = e.company_id AND e.announcement_date <= p.trade_date
ASOF LEFT JOIN (FROM index_bars WHERE index_name = 'SPY') b ON e.announcement_date <= b.trade_date
