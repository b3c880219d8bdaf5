-- Each announcement once, with its sector and day-1 return, if it has both.
-- uses: full_dataset
SELECT DISTINCT sector, event_id, ticker, announcement_date, abnormal_return
FROM full_dataset
WHERE window_days = 1 AND sector IS NOT NULL AND abnormal_return IS NOT NULL
