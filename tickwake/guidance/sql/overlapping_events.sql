WITH days AS (
    SELECT company_id, announcement_date AS day, count(*) AS events
    FROM guidance_events
    GROUP BY ALL
), distances AS (
    SELECT e.id, d.day - e.announcement_date AS gap, d.events
    FROM guidance_events e
    JOIN days d USING (company_id)
)
SELECT id AS event_id, (sum(events) FILTER (gap = 0) - 1)::BIGINT AS same_day,
       coalesce(sum(events) FILTER (gap BETWEEN -34 AND -1), 0)::BIGINT AS earlier,
       coalesce(sum(events) FILTER (gap BETWEEN 1 AND 34), 0)::BIGINT AS later,
       (min(gap) FILTER (gap > 0))::INT AS days_to_next,
       same_day = 0 AND earlier = 0 AND later = 0 AS isolated
FROM distances
GROUP BY id
