-- uses: requested_rows
SELECT request_id, metric_id, ticker, revision_type, pct_change, abnormal_return
FROM requested_rows
WHERE tab = 'revisions' AND metric_type = coalesce(chosen_metric, 'revenue')
  AND window_days = chosen_window AND pct_change IS NOT NULL AND abnormal_return IS NOT NULL
