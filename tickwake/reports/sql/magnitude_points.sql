-- uses: full_dataset
SELECT metric_id, ticker, revision_type, pct_change, abnormal_return
FROM full_dataset
WHERE metric_type = 'revenue' AND window_days = 1
  AND pct_change IS NOT NULL AND abnormal_return IS NOT NULL
