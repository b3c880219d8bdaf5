-- uses: price_bars, index_bars
WITH spy AS (
    FROM index_bars WHERE index_name = 'SPY'
), e AS (
    SELECT id, company_id, announcement_date AS day FROM guidance_events
)
SELECT e.id AS event_id,
       CASE WHEN e.day - p0.trade_date <= 14 AND p1.trade_date - e.day <= 14
            THEN (p1.close - p0.close)::DOUBLE / nullif(p0.close, 0) * 100 END AS stock_move,
       CASE WHEN e.day - b0.trade_date <= 14 AND b1.trade_date - e.day <= 14
            THEN (b1.close - b0.close)::DOUBLE / nullif(b0.close, 0) * 100 END AS benchmark_move,
       stock_move - benchmark_move AS abnormal_move
FROM e
ASOF LEFT JOIN price_bars p0 ON p0.company_id = e.company_id AND e.day > p0.trade_date
ASOF LEFT JOIN price_bars p1 ON p1.company_id = e.company_id AND e.day <= p1.trade_date
ASOF LEFT JOIN spy b0 ON e.day > b0.trade_date
ASOF LEFT JOIN spy b1 ON e.day <= b1.trade_date
