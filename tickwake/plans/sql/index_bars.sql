-- The current bar of each index and day, numbered along its series.
SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY trade_date) AS bar_no
FROM benchmark_history
WHERE id IN (SELECT max(id) FROM benchmark_history GROUP BY index_name, trade_date)
