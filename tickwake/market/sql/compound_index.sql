-- uses: index_bars
SELECT a.index_name, a.trade_date,
       round((450 * product(1 + coalesce(b.daily_return, 0)))::DECIMAL(38, 9), 4)::DOUBLE AS level
FROM index_bars a
JOIN index_bars b ON b.index_name = a.index_name AND b.trade_date <= a.trade_date
GROUP BY ALL
