-- The appended metrics, without the ids that the store is free to choose.
-- uses: sent_figures, announcement_rejects
SELECT f.message_id, f.figure_no, c.id AS company_id, f.announcement_date,
       coalesce(f.fiscal_year, year(f.announcement_date))::INT AS fiscal_year, f.fiscal_quarter,
       f.metric_type, f.prior_value, f.new_value, f.prior_low, f.prior_high, f.new_low, f.new_high,
       f.revision_type, f.pct_change, f.abs_change,
       coalesce(f.unit, CASE f.metric_type WHEN 'revenue' THEN 'billions'
                                           WHEN 'eps' THEN 'dollars' ELSE 'percent' END) AS unit
FROM sent_figures f
JOIN companies c ON c.ticker = f.ticker
WHERE f.message_id NOT IN (SELECT message_id FROM announcement_rejects)
