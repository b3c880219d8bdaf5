-- Labels spread outward from every announcement that is the first to cite each of its URLs.
WITH RECURSIVE citations AS (
    SELECT DISTINCT event_id, min(event_id) OVER (PARTITION BY url) AS first_citer
    FROM source_documents
    WHERE url <> '' AND event_id IN (SELECT id FROM guidance_events)
), links AS (
    SELECT event_id AS one, first_citer AS other FROM citations
    UNION SELECT first_citer, event_id FROM citations
), reached (event_id, label) AS (
    SELECT id, id
    FROM guidance_events
    WHERE id NOT IN (SELECT event_id FROM citations WHERE first_citer < event_id)
    UNION
    SELECT l.other, r.label FROM reached r JOIN links l ON l.one = r.event_id AND r.label < l.other
)
SELECT event_id, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM reached
GROUP BY event_id
