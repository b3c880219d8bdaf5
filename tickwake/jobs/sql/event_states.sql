-- The stored announcements with their figures and windows, by one fresh study.
-- uses: stored_announcements, updated_companies, updated_events, updated_metrics, updated_bars
WITH guidance_events AS (FROM updated_events), guidance_metrics AS (FROM updated_metrics),
     price_history AS (FROM updated_bars)
SELECT a.origin, a.origin_id, a.announcement_date, c.ticker, c.sector,
       count(DISTINCT m.id) AS metrics, a.documents, count(w.metric_id) AS windows,
       max(w.abnormal_return) FILTER (w.window_days = 20) AS abnormal_20,
       list(w.abnormal_return) FILTER (w.window_days = 1) AS day_one_returns
FROM stored_announcements a
JOIN updated_companies c ON c.id = a.company_id
LEFT JOIN guidance_metrics m ON m.event_id = a.id
LEFT JOIN ({event_windows}) w ON w.metric_id = m.id
GROUP BY ALL
