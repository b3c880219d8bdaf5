SELECT e.id AS event_id, d.id AS document_id, e.company_id, e.announcement_date, d.doc_type, d.url,
       (d.retrieved_at::DATE - e.announcement_date)::INT AS lag_days
FROM guidance_events e
LEFT JOIN source_documents d ON d.event_id = e.id
