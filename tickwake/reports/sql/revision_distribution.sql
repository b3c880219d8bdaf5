-- uses: full_dataset
SELECT revision_type, count(DISTINCT metric_id) AS metric_count,
       row_number() OVER (ORDER BY metric_count DESC, revision_type)::INT AS position
FROM full_dataset
WHERE revision_type IS NOT NULL
GROUP BY revision_type
