-- uses: normalize_metrics
SELECT m.*, e.company_id, e.announcement_date, e.fiscal_year, e.fiscal_quarter
FROM normalize_metrics m
JOIN guidance_events e ON e.id = m.event_id
