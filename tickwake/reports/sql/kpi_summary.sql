-- uses: full_dataset
SELECT count(DISTINCT event_id) AS total_events, count(DISTINCT ticker) AS total_companies,
       100 * count(DISTINCT metric_id) FILTER (revision_type = 'raised')
           / greatest(count(DISTINCT metric_id), 1) AS pct_raised,
       (avg(abnormal_return) FILTER (window_days = 1))::DOUBLE AS avg_day1_abnormal
FROM full_dataset
