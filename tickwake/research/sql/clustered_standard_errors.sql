-- uses: full_dataset
WITH residuals AS (
    SELECT metric_type, revision_type, window_days, ticker, abnormal_return,
           avg(abnormal_return) OVER (PARTITION BY metric_type, revision_type, window_days) AS mean
    FROM full_dataset
    WHERE window_days > 0 AND revision_type IS NOT NULL AND abnormal_return IS NOT NULL
), clusters AS (
    SELECT metric_type, revision_type, window_days, ticker, mean,
           count(*) AS size, sum(abnormal_return - mean) AS residual
    FROM residuals
    GROUP BY ALL
)
SELECT metric_type, revision_type, window_days, sum(size)::BIGINT AS n, count(*) AS companies,
       mean::DOUBLE AS avg_abnormal,
       sqrt(sum(residual * residual) * count(*) / nullif(count(*) - 1, 0)) / sum(size) AS std_error
FROM clusters
GROUP BY metric_type, revision_type, window_days, mean
