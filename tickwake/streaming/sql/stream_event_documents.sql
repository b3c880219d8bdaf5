SELECT d.id AS document_id, e.id AS event_id, e.company_id, d.doc_type, d.retrieved_at
FROM source_documents d
JOIN guidance_events e ON e.id = d.event_id
WHERE d.retrieved_at BETWEEN e.created_at - INTERVAL 24 HOUR AND e.created_at + INTERVAL 168 HOUR
