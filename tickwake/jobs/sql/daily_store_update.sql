-- One fresh study, with the updated tables standing in for the supplied ones.
-- uses: updated_companies, updated_figures, updated_events, updated_metrics, updated_bars
WITH companies AS (FROM updated_companies), guidance_events AS (FROM updated_events),
     guidance_metrics AS (FROM updated_metrics), price_history AS (FROM updated_bars)
SELECT f.origin, f.origin_id, f.figure_no::INT AS figure_no, d.ticker, d.sector,
       d.prior_value, d.new_value, d.revision_type, d.pct_change, d.abs_change, q.reason,
       max(d.abnormal_return) FILTER (d.window_days = 1) AS abnormal_1,
       max(d.abnormal_return) FILTER (d.window_days = 20) AS abnormal_20
FROM updated_figures f
JOIN ({full_dataset}) d ON d.metric_id = f.id
LEFT JOIN ({quarantine_metrics}) q ON q.metric_id = f.id
GROUP BY ALL
