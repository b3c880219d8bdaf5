-- uses: price_bars
SELECT e.id AS event_id, p.trade_date,
       (row_number() OVER (PARTITION BY e.id ORDER BY p.trade_date) - 1)::INT AS bar_offset,
       p.close, p.volume
FROM guidance_events e
JOIN price_bars p ON p.company_id = e.company_id
                 AND p.trade_date BETWEEN e.announcement_date AND e.announcement_date + 34
