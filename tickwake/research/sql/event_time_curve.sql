-- uses: full_dataset, window_prices
SELECT d.revision_type, w.window_days, count(p1 / p0 - b1 / b0) AS n,
       avg(((p1 - p0) / p0 - (b1 - b0) / b0) * 100) AS avg_abnormal
FROM full_dataset d
JOIN window_prices w ON w.event_id = d.event_id
WHERE d.window_days = 0 AND d.revision_type IS NOT NULL
GROUP BY ALL
