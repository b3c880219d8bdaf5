-- uses: requested_rows
SELECT request_id, ticker, sector, announcement_date, metric_type, revision_type, pct_change,
       min(shown_return) AS abnormal_return, window_days
FROM requested_rows r
WHERE tab = 'data'
GROUP BY request_id, ticker, sector, announcement_date, metric_type, revision_type, pct_change,
         r.abnormal_return, window_days
