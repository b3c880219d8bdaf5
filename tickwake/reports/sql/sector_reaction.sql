-- uses: full_dataset
SELECT sector, avg(abnormal_return)::DOUBLE AS avg_abnormal,
       median(abnormal_return::DOUBLE) AS median, stddev_samp(abnormal_return) AS std,
       count(abnormal_return) AS n,
       row_number() OVER (ORDER BY avg_abnormal DESC NULLS LAST, sector)::INT AS position
FROM full_dataset
WHERE window_days = 1 AND sector IS NOT NULL
GROUP BY sector
