-- uses: full_dataset
WITH figures AS (
    SELECT a.metric_type, a.pct_change, a.abnormal_return AS day1,
           b.abnormal_return - a.abnormal_return AS drift,
           rank() OVER (PARTITION BY a.metric_type ORDER BY a.pct_change) - 1 AS smaller,
           count(*) OVER (PARTITION BY a.metric_type) AS total
    FROM full_dataset a
    JOIN full_dataset b ON b.metric_id = a.metric_id AND a.window_days = 1 AND b.window_days = 20
    WHERE a.pct_change IS NOT NULL AND drift IS NOT NULL
)
SELECT metric_type, (1 + 10 * smaller // total)::INT AS decile, count(*) AS n,
       min(pct_change) AS min_pct, max(pct_change) AS max_pct,
       avg(day1)::DOUBLE AS avg_day1, avg(drift)::DOUBLE AS avg_drift
FROM figures
GROUP BY ALL
