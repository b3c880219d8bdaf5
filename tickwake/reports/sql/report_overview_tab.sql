-- uses: requested_rows
SELECT request_id, count(DISTINCT event_id) AS total_events,
       count(DISTINCT ticker) AS total_companies,
       100 * count(DISTINCT metric_id) FILTER (revision_type = 'raised')
           / count(DISTINCT metric_id) AS pct_raised,
       (avg(abnormal_return) FILTER (window_days = 1))::DOUBLE AS avg_day1_abnormal
FROM requested_rows
WHERE tab = 'overview'
GROUP BY request_id
