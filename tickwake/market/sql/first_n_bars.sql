-- uses: price_bars
SELECT company_id, (bar_no - min(bar_no) OVER (PARTITION BY company_id) + 1)::INT AS position,
       trade_date, close
FROM price_bars
WHERE trade_date >= DATE '2024-07-01'
QUALIFY position <= 25
