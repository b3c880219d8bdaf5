-- uses: price_bars
WITH moves AS (
    SELECT p.company_id, c.sector, p.trade_date,
           CASE WHEN n.trade_date - p.trade_date <= 14
                 AND abs(n.close - p.close) < 100 * abs(p.close)
                THEN (n.close - p.close)::DOUBLE / p.close * 100 END AS move
    FROM price_bars p
    JOIN companies c ON c.id = p.company_id AND c.sector IS NOT NULL
    LEFT JOIN price_bars n ON n.company_id = p.company_id AND n.bar_no = p.bar_no + 1
)
SELECT e.id AS event_id, own.sector, own.trade_date AS anchor_date, own.move AS own_return,
       count(peer.move) AS peers, avg(peer.move) AS peer_return
FROM guidance_events e
ASOF JOIN moves own ON own.company_id = e.company_id AND e.announcement_date <= own.trade_date
LEFT JOIN moves peer ON peer.sector = own.sector AND peer.trade_date = own.trade_date
                    AND peer.company_id <> own.company_id
WHERE own.trade_date - e.announcement_date <= 14
GROUP BY ALL
