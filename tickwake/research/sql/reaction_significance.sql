-- uses: full_dataset
SELECT metric_type, revision_type, window_days, count(*) AS n,
       avg(abnormal_return)::DOUBLE AS avg_abnormal, stddev_samp(abnormal_return) AS std,
       CASE WHEN count(DISTINCT abnormal_return) > 1
            THEN avg_abnormal * sqrt(n) / std END AS t_stat,
       avg((abnormal_return > 0)::INT) AS share_positive
FROM full_dataset
WHERE window_days > 0 AND revision_type IS NOT NULL AND abnormal_return IS NOT NULL
GROUP BY metric_type, revision_type, window_days
