-- A loaded company keeps all its bars, so its windows are those of the unfiltered tables.
-- uses: full_dataset, rejected_rows
SELECT sector, window_days, count(DISTINCT event_id) AS events, count(*) AS metrics,
       count(abnormal_return) AS n, avg(abnormal_return)::DOUBLE AS avg_abnormal
FROM full_dataset
WHERE sector IS NOT NULL AND window_days IS NOT NULL
  AND metric_id NOT IN (SELECT row_id FROM rejected_rows WHERE table_name = 'guidance_metrics')
GROUP BY sector, window_days
