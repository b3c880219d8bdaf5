-- uses: full_dataset
SELECT *
FROM full_dataset
WHERE metric_type = 'eps' AND window_days = 5 AND revision_type = 'lowered'
