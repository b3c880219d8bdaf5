-- uses: announced_figures, rounded_returns
SELECT metric_id, event_id,
       CASE WHEN overflow THEN 'change_overflow' ELSE 'return_overflow' END AS reason
FROM announced_figures
WHERE overflow OR event_id IN (
    SELECT event_id
    FROM rounded_returns
    WHERE greatest(abs(stock_return), abs(benchmark_return), abs(abnormal_return)) >= 10000
)
