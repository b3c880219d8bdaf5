-- uses: announced_figures
SELECT strftime(announcement_date, '%Y-%m') AS month, revision_type, count(*) AS metric_count
FROM announced_figures
WHERE revision_type IS NOT NULL AND company_id IN (SELECT id FROM companies)
GROUP BY ALL
