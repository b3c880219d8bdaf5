-- uses: full_dataset
SELECT strftime(announcement_date, '%Y-%m') AS month, revision_type,
       count(DISTINCT metric_id) AS metric_count,
       list_position(['raised', 'lowered', 'reaffirmed', 'initiated', 'withdrawn'], revision_type)
           AS type_order
FROM full_dataset
WHERE revision_type IS NOT NULL
GROUP BY month, revision_type
