-- uses: window_prices, event_anchors
SELECT w.event_id, w.window_days,
       CASE WHEN a.stock_date IS NULL THEN 'no_first_bar'
            WHEN p1 IS NULL THEN 'no_last_bar'
            WHEN a.stock_close = 0 THEN 'zero_close' END AS stock_gap,
       CASE WHEN a.benchmark_date IS NULL THEN 'no_first_bar'
            WHEN b1 IS NULL THEN 'no_last_bar'
            WHEN a.benchmark_close = 0 THEN 'zero_close' END AS benchmark_gap
FROM window_prices w
JOIN event_anchors a ON a.event_id = w.event_id
WHERE w.window_days IN (0, 1, 3, 5, 20) AND p1 / p0 - b1 / b0 IS NULL
