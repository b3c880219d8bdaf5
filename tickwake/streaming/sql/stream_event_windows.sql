-- uses: event_windows
SELECT metric_id, window_days, stock_return, benchmark_return, abnormal_return FROM event_windows
