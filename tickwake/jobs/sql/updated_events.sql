-- The announcements of the updated figures.
-- uses: updated_figures
SELECT DISTINCT event_id AS id, company_id, announcement_date, fiscal_year, fiscal_quarter,
       source_type
FROM updated_figures
