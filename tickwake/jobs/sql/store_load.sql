-- uses: rejected_rows
WITH supplied AS (
    SELECT 'companies' AS table_name, count(*) AS rows_read FROM companies
    UNION ALL SELECT 'guidance_events', count(*) FROM guidance_events
    UNION ALL SELECT 'guidance_metrics', count(*) FROM guidance_metrics
    UNION ALL SELECT 'source_documents', count(*) FROM source_documents
    UNION ALL SELECT 'price_history', count(*) FROM price_history
    UNION ALL SELECT 'benchmark_history', count(*) FROM benchmark_history
    UNION ALL SELECT 'event_windows', 0
)
SELECT table_name, rows_read,
       rows_read - count(row_id) AS rows_loaded, count(row_id) AS rows_rejected
FROM supplied
LEFT JOIN rejected_rows USING (table_name)
GROUP BY table_name, rows_read
