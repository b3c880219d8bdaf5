-- uses: price_bars
SELECT c.id AS company_id, c.ticker, p.trade_date, open, high, low, close, volume, adj_close
FROM companies c
LEFT JOIN price_bars p ON p.company_id = c.id
