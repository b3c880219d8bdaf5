-- uses: detail_source
SELECT ticker, sector, announcement_date, metric_type, revision_type, pct_change,
       min(shown_return) AS abnormal_return, window_days
FROM detail_source d
GROUP BY ticker, sector, announcement_date, metric_type, revision_type, pct_change,
         d.abnormal_return, window_days
