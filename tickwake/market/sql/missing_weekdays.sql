-- uses: price_bars
WITH calendar AS (
    SELECT company_id,
           unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS day
    FROM price_history
    GROUP BY company_id
)
SELECT c.company_id, c.day AS missing_date,
       p.trade_date AS previous_date, n.trade_date AS next_date,
       c.day IN (SELECT trade_date FROM benchmark_history WHERE index_name = 'SPY') AS market_open
FROM calendar c
ASOF JOIN price_bars p ON p.company_id = c.company_id AND c.day >= p.trade_date
ASOF JOIN price_bars n ON n.company_id = c.company_id AND c.day <= n.trade_date
WHERE isodow(c.day) <= 5 AND p.trade_date < n.trade_date
