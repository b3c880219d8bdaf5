-- The points that companies are clustered by.
-- uses: full_dataset
WITH returns AS (
    SELECT ticker, revision_type AS kind, window_days, abnormal_return::DOUBLE AS value
    FROM full_dataset
)
SELECT ticker,
       median(value) FILTER (kind = 'raised' AND window_days = 1) AS raise_1,
       median(value) FILTER (kind = 'raised' AND window_days = 20) AS raise_20,
       median(value) FILTER (kind = 'lowered' AND window_days = 1) AS cut_1,
       median(value) FILTER (kind = 'lowered' AND window_days = 20) AS cut_20
FROM returns
GROUP BY ticker
HAVING raise_1 + raise_20 + cut_1 + cut_20 IS NOT NULL
