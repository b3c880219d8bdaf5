-- The loaded and the appended figures as they were supplied, with their announcements' columns.
-- uses: rejected_rows, updated_companies
WITH companies AS (FROM updated_companies)
SELECT 'loaded' AS origin, m.id AS origin_id, 0 AS figure_no, m.*,
       e.company_id, e.announcement_date, e.fiscal_year, e.fiscal_quarter, e.source_type
FROM guidance_metrics m
JOIN guidance_events e ON e.id = m.event_id
ANTI JOIN rejected_rows ON table_name = 'guidance_metrics' AND row_id = m.id
UNION ALL BY NAME
SELECT 'inbox' AS origin, message_id AS origin_id,
       * REPLACE ((1::BIGINT << 60) + id AS id, (1::BIGINT << 60) + event_id AS event_id)
FROM ({arriving_metrics})
