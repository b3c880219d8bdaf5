-- The usual study, with the arriving rows standing in for the stored ones.
-- uses: arriving_metrics
WITH guidance_metrics AS (
    FROM arriving_metrics
), guidance_events AS (
    SELECT DISTINCT event_id AS id, company_id, announcement_date, fiscal_year, fiscal_quarter
    FROM arriving_metrics
)
SELECT a.message_id, a.figure_no, w.window_days, n.revision_type, n.pct_change,
       w.stock_return, w.benchmark_return, w.abnormal_return, w.is_positive_revision
FROM arriving_metrics a
JOIN ({normalize_metrics}) n ON n.metric_id = a.id
JOIN ({event_windows}) w ON w.metric_id = a.id
