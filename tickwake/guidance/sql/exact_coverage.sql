-- The true counts that the coverage sketches estimate.
WITH figures AS (
    SELECT strftime(e.announcement_date, '%Y-%m') AS month, e.id AS event_id, e.company_id
    FROM guidance_metrics m
    JOIN guidance_events e ON e.id = m.event_id
)
SELECT month, count(*) AS metrics, count(DISTINCT event_id) AS events,
       count(DISTINCT company_id) AS companies,
       (SELECT count(DISTINCT company_id) FROM figures WHERE month <= f.month) AS companies_to_date
FROM figures f
GROUP BY month
