-- uses: accepted_figures, rounded_returns
SELECT m.metric_id, r.window_days,
       try_cast(r.stock_return AS DECIMAL(10, 6)) AS stock_return,
       try_cast(r.benchmark_return AS DECIMAL(10, 6)) AS benchmark_return,
       try_cast(r.abnormal_return AS DECIMAL(10, 6)) AS abnormal_return,
       NULL::DECIMAL(10, 6) AS volatility,
       m.revision_type IN ('raised', 'initiated') AS is_positive_revision
FROM accepted_figures m
JOIN rounded_returns r ON r.event_id = m.event_id
