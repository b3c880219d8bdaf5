-- A burst starts on a date with no announcement in the three days before it.
WITH starts AS (
    SELECT DISTINCT company_id, announcement_date AS first_date
    FROM guidance_events
    EXCEPT
    SELECT company_id, announcement_date + unnest([1, 2, 3]) FROM guidance_events
)
SELECT e.company_id, s.first_date, max(e.announcement_date) AS last_date, count(*) AS events
FROM guidance_events e
ASOF JOIN starts s ON s.company_id = e.company_id AND e.announcement_date >= s.first_date
GROUP BY ALL
