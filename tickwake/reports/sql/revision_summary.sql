SELECT count(DISTINCT e.id) AS total_events, count(*) AS total_metrics,
       count(DISTINCT c.ticker) AS total_companies,
       min(e.announcement_date) AS first_date, max(e.announcement_date) AS last_date
FROM guidance_metrics m
JOIN guidance_events e ON e.id = m.event_id
JOIN companies c ON c.id = e.company_id
