-- uses: tiered_dataset
SELECT window_days, grouping(sector, cap_tier, metric_type, revision_type)::INT AS rolled_up,
       sector, cap_tier, metric_type, revision_type,
       count(*) AS metrics, count(DISTINCT event_id) AS events,
       count(abnormal_return) AS n, avg(abnormal_return)::DOUBLE AS avg_abnormal
FROM tiered_dataset
WHERE window_days IS NOT NULL
GROUP BY window_days, CUBE (sector, cap_tier, metric_type, revision_type)
