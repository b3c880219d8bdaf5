-- The figures of the reports for the default request.
-- uses: full_dataset, revision_distribution, revision_timeline, magnitude_points, detail_table
SELECT 'distribution' AS report, revision_type AS item, metric_count::DOUBLE AS value
FROM revision_distribution
UNION ALL
SELECT 'timeline', month || ' ' || revision_type, metric_count FROM revision_timeline
UNION ALL
SELECT 'sectors', sector, avg(abnormal_return)
FROM full_dataset WHERE window_days = 1 AND sector IS NOT NULL GROUP BY sector
UNION ALL
SELECT 'reactions', window_days::TEXT, median(abnormal_return::DOUBLE)
FROM full_dataset WHERE abnormal_return IS NOT NULL GROUP BY window_days
UNION ALL SELECT 'rows', 'dataset', count(*) FROM full_dataset
UNION ALL SELECT 'rows', 'revisions', count(*) FROM magnitude_points
UNION ALL SELECT 'rows', 'data', count(*) FROM detail_table
