-- uses: event_windows
SELECT window_days, count(*) AS row_count, count(DISTINCT metric_id) AS metrics,
       count(abnormal_return) AS abnormal_count,
       sum(stock_return)::DECIMAL(28, 6) AS stock_sum,
       sum(benchmark_return)::DECIMAL(28, 6) AS benchmark_sum,
       sum(abnormal_return)::DECIMAL(28, 6) AS abnormal_sum
FROM event_windows
GROUP BY window_days
