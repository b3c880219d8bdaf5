-- uses: price_bars, index_bars
WITH bars AS (
    SELECT 'company' AS kind, p.trade_date, c.ticker AS series, p.close
    FROM (FROM companies ORDER BY market_cap_usd DESC NULLS LAST, id LIMIT 1) c
    JOIN price_bars p ON p.company_id = c.id
    UNION ALL
    SELECT 'index', trade_date, index_name, close FROM index_bars WHERE index_name = 'SPY'
)
SELECT * FROM bars WHERE trade_date BETWEEN DATE '2024-01-02' AND DATE '2024-06-28'
