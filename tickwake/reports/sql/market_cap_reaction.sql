-- uses: tiered_dataset
SELECT cap_tier, tier_order, avg(abnormal_return)::DOUBLE AS avg_abnormal,
       count(abnormal_return) AS n
FROM tiered_dataset
WHERE window_days = 1
GROUP BY ALL
