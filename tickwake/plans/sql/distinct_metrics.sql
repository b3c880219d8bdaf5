-- uses: full_dataset
SELECT DISTINCT * EXCLUDE (
    window_days, stock_return, benchmark_return, abnormal_return, is_positive_revision
)
FROM full_dataset
