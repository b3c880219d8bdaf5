-- Every announcement after a load and an update, also those without figures, with its filings.
-- uses: rejected_rows, updated_companies
WITH companies AS (FROM updated_companies), loaded_documents AS (
    FROM source_documents ANTI JOIN rejected_rows ON table_name = 'source_documents' AND row_id = id
)
SELECT 'loaded' AS origin, e.id AS origin_id, e.id, e.company_id, e.announcement_date,
       (SELECT count(*) FROM loaded_documents WHERE event_id = e.id) AS documents
FROM guidance_events e
ANTI JOIN rejected_rows ON table_name = 'guidance_events' AND row_id = e.id
UNION ALL
SELECT DISTINCT 'inbox', message_id, (1::BIGINT << 60) + message_id, c.id, announcement_date,
       coalesce(list_count(filings), 0)
FROM announcement_inbox
JOIN companies c USING (ticker)
ANTI JOIN ({announcement_rejects}) USING (message_id)
