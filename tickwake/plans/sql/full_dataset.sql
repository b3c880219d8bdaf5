-- uses: metric_writeback, event_windows
SELECT c.ticker, c.name AS company_name, c.sector, c.exchange, c.market_cap_usd,
       e.id AS event_id, e.announcement_date, e.fiscal_year, e.fiscal_quarter, e.source_type,
       m.id AS metric_id, m.metric_type, m.prior_value, m.new_value, m.revision_type,
       m.pct_change, m.abs_change, m.unit,
       w.window_days, w.stock_return, w.benchmark_return, w.abnormal_return, w.is_positive_revision
FROM companies c
JOIN guidance_events e ON e.company_id = c.id
JOIN metric_writeback m ON m.event_id = e.id
LEFT JOIN event_windows w ON w.metric_id = m.id
