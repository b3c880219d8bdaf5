-- uses: announced_figures
SELECT metric_id, company_id, metric_type, fiscal_year, fiscal_quarter,
       announcement_date AS valid_from, lead(announcement_date) OVER outlook AS valid_to,
       new_value AS guided_value, prior_value <> lag(new_value) OVER outlook AS prior_mismatch
FROM announced_figures
WHERE metric_id IN (
    SELECT max(metric_id)
    FROM announced_figures
    GROUP BY company_id, metric_type, fiscal_year, fiscal_quarter, announcement_date
)
WINDOW outlook AS (
    PARTITION BY company_id, metric_type, fiscal_year, fiscal_quarter ORDER BY announcement_date
)
