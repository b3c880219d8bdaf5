-- The current bar of each company and day, numbered along its series.
SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY trade_date) AS bar_no
FROM price_history
WHERE id IN (SELECT max(id) FROM price_history GROUP BY company_id, trade_date)
