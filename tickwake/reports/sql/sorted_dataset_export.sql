-- uses: full_dataset
SELECT row_number() OVER (ORDER BY announcement_date DESC, ticker, metric_id, window_days)
           AS position,
       announcement_date, ticker, metric_id, window_days, abnormal_return
FROM full_dataset
