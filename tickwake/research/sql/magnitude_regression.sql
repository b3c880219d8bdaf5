-- uses: full_dataset
WITH points AS (
    SELECT sector, metric_type, pct_change AS x, abnormal_return AS y
    FROM full_dataset
    WHERE window_days = 1 AND sector IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
)
SELECT sector, metric_type, count(*) AS n,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM points
GROUP BY sector, metric_type
