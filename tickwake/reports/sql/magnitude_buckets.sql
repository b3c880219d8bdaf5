-- Percent changes are whole ten-millionths here, so that bucket membership is exact.
-- uses: full_dataset
WITH points AS (
    SELECT *, (pct_change::DECIMAL(24, 4) * 10000000)::HUGEINT AS x,
           min(x) OVER () AS least, max(x) OVER () AS most
    FROM full_dataset
    WHERE metric_type = 'revenue' AND window_days = 1 AND pct_change IS NOT NULL
), placed AS (
    SELECT *,
           CASE WHEN least < most THEN 0 WHEN x = 0 THEN 10000 ELSE abs(x) // 1000 END AS spread,
           least - spread AS lo, most - least + 2 * spread AS span,
           greatest((5 * (x - lo) + span - 1) // span - 1, 0)::INT AS bucket
    FROM points
)
SELECT metric_id, pct_change, abnormal_return, bucket,
       (lo + bucket * span / 5 - if(bucket = 0, (most - least) / 1000, 0)) / 1e7 AS bucket_low,
       (lo + (bucket + 1) * span / 5) / 1e7 AS bucket_high
FROM placed
