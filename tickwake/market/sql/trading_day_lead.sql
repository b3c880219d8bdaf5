-- uses: price_bars
SELECT a.company_id, a.trade_date, a.close,
       max(b.close) FILTER (step = 1) AS close_1, max(b.close) FILTER (step = 3) AS close_3,
       max(b.close) FILTER (step = 5) AS close_5, max(b.close) FILTER (step = 20) AS close_20,
       max(b.trade_date) FILTER (step = 20) AS date_20
FROM (SELECT *, unnest([1, 3, 5, 20]) AS step FROM price_bars) a
LEFT JOIN price_bars b ON b.company_id = a.company_id AND b.bar_no = a.bar_no + a.step
GROUP BY ALL
