-- What one fresh study puts into each month. Increments and compaction must leave just that.
-- uses: updated_figures, updated_events, updated_metrics, updated_bars
WITH guidance_events AS (FROM updated_events), guidance_metrics AS (FROM updated_metrics),
     price_history AS (FROM updated_bars)
SELECT table_name, date_trunc('month', announcement_date)::DATE AS month,
       count(*) AS stored_rows, count(*) AS fresh_rows, 0::BIGINT AS drifted_figures
FROM (
    SELECT 'guidance_metrics' AS table_name, id FROM guidance_metrics
    UNION ALL SELECT 'event_windows', metric_id FROM ({event_windows})
    UNION ALL SELECT 'quarantined_metrics', metric_id FROM ({quarantine_metrics})
)
JOIN updated_figures USING (id)
GROUP BY ALL
