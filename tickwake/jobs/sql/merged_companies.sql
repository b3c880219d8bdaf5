-- The companies after a merge. The id of a new company is free, and null here.
WITH winners AS (
    SELECT *
    FROM company_inbox
    WHERE length(ticker) <= 10 AND length(name) <= 200
      AND coalesce(length(sector), 0) <= 100 AND coalesce(length(exchange), 0) <= 20
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT w.ticker, c.id, w.name, w.sector, w.exchange, w.market_cap_usd,
       CASE WHEN c.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM winners w
LEFT JOIN companies c USING (ticker)
UNION ALL
SELECT ticker, id, name, sector, exchange, market_cap_usd, 'kept'
FROM companies
ANTI JOIN winners USING (ticker)
