-- Of the loaded figures that are equal as supplied within one announcement, the first stays.
-- uses: full_dataset, rejected_rows, end_to_end_refresh
WITH captures AS (
    SELECT id, min(id) OVER (
        PARTITION BY company_id, announcement_date, fiscal_year, fiscal_quarter
    ) AS survivor
    FROM guidance_events
    ANTI JOIN rejected_rows ON table_name = 'guidance_events' AND row_id = id
), kept AS (
    SELECT survivor, min(m.id) AS metric_id
    FROM guidance_metrics m
    JOIN captures c ON c.id = m.event_id
    ANTI JOIN rejected_rows ON table_name = 'guidance_metrics' AND row_id = m.id
    GROUP BY survivor, metric_type, prior_value, new_value, prior_low, prior_high, new_low,
             new_high, revision_type, pct_change, abs_change, unit
), merged AS (
    SELECT sector, window_days, count(DISTINCT survivor) AS events, count(*) AS metrics,
           count(abnormal_return) AS n, avg(abnormal_return)::DOUBLE AS avg_abnormal
    FROM kept JOIN full_dataset USING (metric_id)
    GROUP BY sector, window_days
)
SELECT merged.*, c.events AS captured_events, c.metrics AS captured_metrics,
       c.avg_abnormal AS captured_avg_abnormal
FROM merged
JOIN end_to_end_refresh c USING (sector, window_days)
