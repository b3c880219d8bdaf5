-- uses: detail_table
SELECT *
FROM detail_table
WHERE window_days = 5 AND pct_change <= -2 AND abnormal_return > 0
  AND year(announcement_date) = 2024 AND sector LIKE '%e%'
