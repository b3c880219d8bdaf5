-- uses: index_bars
WITH wanted AS (
    SELECT index_name,
           unnest((SELECT list(DISTINCT announcement_date) FROM guidance_events)) AS day
    FROM (SELECT DISTINCT index_name FROM benchmark_history)
), anchored AS (
    SELECT w.*, b.bar_no, b.close, unnest([0, 1, 3, 5, 20]) AS window_days
    FROM wanted w
    ASOF LEFT JOIN index_bars b ON b.index_name = w.index_name AND w.day <= b.trade_date
)
SELECT a.index_name, a.day AS announcement_date, a.window_days,
       (b.close - a.close)::DOUBLE / nullif(a.close, 0) * 100 AS benchmark_return
FROM anchored a
LEFT JOIN index_bars b ON b.index_name = a.index_name AND b.bar_no = a.bar_no + a.window_days
