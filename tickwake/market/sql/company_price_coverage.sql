SELECT c.id AS company_id, c.ticker, count(p.id) AS stored_rows,
       count(DISTINCT p.trade_date) AS bar_count,
       min(p.trade_date) AS first_date, max(p.trade_date) AS last_date,
       last(p.close ORDER BY p.trade_date, p.id) AS last_close
FROM companies c
LEFT JOIN price_history p ON p.company_id = c.id
GROUP BY c.id, c.ticker
